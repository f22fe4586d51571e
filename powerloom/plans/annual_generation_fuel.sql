-- Annual totals of the monthly table where any missing value makes the total missing.
WITH d AS (SELECT DISTINCT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, fuel_consumed_units_january, fuel_consumed_units_february, fuel_consumed_units_march, fuel_consumed_units_april, fuel_consumed_units_may, fuel_consumed_units_june, fuel_consumed_units_july, fuel_consumed_units_august, fuel_consumed_units_september, fuel_consumed_units_october, fuel_consumed_units_november, fuel_consumed_units_december, fuel_consumed_mmbtu_january, fuel_consumed_mmbtu_february, fuel_consumed_mmbtu_march, fuel_consumed_mmbtu_april, fuel_consumed_mmbtu_may, fuel_consumed_mmbtu_june, fuel_consumed_mmbtu_july, fuel_consumed_mmbtu_august, fuel_consumed_mmbtu_september, fuel_consumed_mmbtu_october, fuel_consumed_mmbtu_november, fuel_consumed_mmbtu_december, fuel_consumed_for_electricity_mmbtu_january, fuel_consumed_for_electricity_mmbtu_february, fuel_consumed_for_electricity_mmbtu_march, fuel_consumed_for_electricity_mmbtu_april, fuel_consumed_for_electricity_mmbtu_may, fuel_consumed_for_electricity_mmbtu_june, fuel_consumed_for_electricity_mmbtu_july, fuel_consumed_for_electricity_mmbtu_august, fuel_consumed_for_electricity_mmbtu_september, fuel_consumed_for_electricity_mmbtu_october, fuel_consumed_for_electricity_mmbtu_november, fuel_consumed_for_electricity_mmbtu_december, net_generation_mwh_january, net_generation_mwh_february, net_generation_mwh_march, net_generation_mwh_april, net_generation_mwh_may, net_generation_mwh_june, net_generation_mwh_july, net_generation_mwh_august, net_generation_mwh_september, net_generation_mwh_october, net_generation_mwh_november, net_generation_mwh_december FROM generation_fuel_wide),
m AS (
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 1 AS month, fuel_consumed_units_january AS fuel_consumed_units, fuel_consumed_mmbtu_january AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_january AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_january AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 2 AS month, fuel_consumed_units_february AS fuel_consumed_units, fuel_consumed_mmbtu_february AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_february AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_february AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 3 AS month, fuel_consumed_units_march AS fuel_consumed_units, fuel_consumed_mmbtu_march AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_march AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_march AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 4 AS month, fuel_consumed_units_april AS fuel_consumed_units, fuel_consumed_mmbtu_april AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_april AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_april AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 5 AS month, fuel_consumed_units_may AS fuel_consumed_units, fuel_consumed_mmbtu_may AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_may AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_may AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 6 AS month, fuel_consumed_units_june AS fuel_consumed_units, fuel_consumed_mmbtu_june AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_june AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_june AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 7 AS month, fuel_consumed_units_july AS fuel_consumed_units, fuel_consumed_mmbtu_july AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_july AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_july AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 8 AS month, fuel_consumed_units_august AS fuel_consumed_units, fuel_consumed_mmbtu_august AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_august AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_august AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 9 AS month, fuel_consumed_units_september AS fuel_consumed_units, fuel_consumed_mmbtu_september AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_september AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_september AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 10 AS month, fuel_consumed_units_october AS fuel_consumed_units, fuel_consumed_mmbtu_october AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_october AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_october AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 11 AS month, fuel_consumed_units_november AS fuel_consumed_units, fuel_consumed_mmbtu_november AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_november AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_november AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 12 AS month, fuel_consumed_units_december AS fuel_consumed_units, fuel_consumed_mmbtu_december AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_december AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_december AS net_generation_mwh FROM d),
c AS (
  SELECT plant_id_eia, make_date(report_year, month, 1) AS report_date,
         nullif(upper(trim(prime_mover_code)), '') AS prime_mover_code,
         nullif(upper(trim(energy_source_code)), '') AS energy_source_code,
         CASE WHEN regexp_full_match(trim(nuclear_unit_id), '\s*(\.+)?\s*') THEN NULL ELSE trim(nuclear_unit_id) END
           AS nuclear_unit_id,
         fuel_consumed_units, fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu, net_generation_mwh
  FROM m WHERE fuel_consumed_units IS NOT NULL OR fuel_consumed_mmbtu IS NOT NULL OR fuel_consumed_for_electricity_mmbtu IS NOT NULL OR net_generation_mwh IS NOT NULL),
s AS (
  SELECT plant_id_eia, report_date, prime_mover_code, energy_source_code, nuclear_unit_id,
       sum(fuel_consumed_units) AS fuel_consumed_units,
       sum(fuel_consumed_mmbtu) AS fuel_consumed_mmbtu,
       sum(fuel_consumed_for_electricity_mmbtu) AS fuel_consumed_for_electricity_mmbtu,
       sum(net_generation_mwh) AS net_generation_mwh
  FROM c GROUP BY 1, 2, 3, 4, 5)
SELECT plant_id_eia, CAST(year(report_date) AS INT) AS report_year, prime_mover_code, energy_source_code,
       count(DISTINCT report_date) AS n_months,
       CASE WHEN count(fuel_consumed_units) = count(*) THEN sum(fuel_consumed_units) END AS fuel_consumed_units,
       CASE WHEN count(fuel_consumed_mmbtu) = count(*) THEN sum(fuel_consumed_mmbtu) END AS fuel_consumed_mmbtu,
       CASE WHEN count(net_generation_mwh) = count(*) THEN sum(net_generation_mwh) END AS net_generation_mwh,
       (CASE WHEN count(fuel_consumed_mmbtu) = count(*) THEN sum(fuel_consumed_mmbtu) END)
         / nullif(CASE WHEN count(fuel_consumed_units) = count(*) THEN sum(fuel_consumed_units) END, 0)
         AS fuel_mmbtu_per_unit
FROM s GROUP BY 1, 2, 3, 4
