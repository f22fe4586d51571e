-- Daily per-plant emission totals over the latest submission of each unit-hour.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id_epa, emissions_unit_id_epa, op_date, op_hour
                               ORDER BY submitted_at DESC) AS rk
  FROM unit_emissions_hourly)
SELECT plant_id_epa, op_date, count(*) AS n_unit_hours, sum(co2_mass_tons) AS co2_mass_tons,
       sum(so2_mass_lbs) AS so2_mass_lbs, sum(nox_mass_lbs) AS nox_mass_lbs,
       sum(heat_content_mmbtu) AS heat_content_mmbtu
FROM r WHERE rk = 1 GROUP BY 1, 2
