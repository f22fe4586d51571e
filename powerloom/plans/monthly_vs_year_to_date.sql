-- Distinct filings whose monthly generation does not add up to the filed year-to-date total.
WITH d AS (
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id,
         coalesce(net_generation_mwh_january, 0) + coalesce(net_generation_mwh_february, 0) + coalesce(net_generation_mwh_march, 0) + coalesce(net_generation_mwh_april, 0) + coalesce(net_generation_mwh_may, 0) + coalesce(net_generation_mwh_june, 0) + coalesce(net_generation_mwh_july, 0) + coalesce(net_generation_mwh_august, 0) + coalesce(net_generation_mwh_september, 0) + coalesce(net_generation_mwh_october, 0) + coalesce(net_generation_mwh_november, 0) + coalesce(net_generation_mwh_december, 0) AS months_sum, net_generation_mwh_year_to_date AS year_to_date
  FROM (SELECT DISTINCT * FROM generation_fuel_wide))
SELECT * FROM d WHERE abs(months_sum - year_to_date) > 0.01 * abs(year_to_date) + 1
