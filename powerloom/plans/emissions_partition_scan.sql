-- Hourly emissions of 2022 in Texas for EIA plant 3, with CO2.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id_epa, emissions_unit_id_epa, op_date, op_hour
            ORDER BY submitted_at DESC, state NULLS FIRST, operating_time_hours NULLS FIRST,
                     gross_load_mw NULLS FIRST, heat_content_mmbtu NULLS FIRST, co2_mass_tons NULLS FIRST,
                     so2_mass_lbs NULLS FIRST, nox_mass_lbs NULLS FIRST) AS rk
  FROM unit_emissions_hourly),
ids AS (SELECT plant_id_epa, min(plant_id_eia) AS plant_id_eia FROM emission_unit_links
        WHERE plant_id_eia IS NOT NULL GROUP BY 1),
z AS (SELECT plant_id_eia, arg_max(nullif(trim(timezone), ''), report_year) AS tz FROM plant_reports
      WHERE nullif(trim(timezone), '') IS NOT NULL GROUP BY 1),
j AS (SELECT r.*, coalesce(ids.plant_id_eia, r.plant_id_epa) AS pid FROM r LEFT JOIN ids USING (plant_id_epa)
      WHERE rk = 1),
k AS (SELECT j.*, make_timestamp(year(op_date), 1, 1, 0, 0, 0) AS jan1, z.tz FROM j LEFT JOIN z ON z.plant_id_eia = j.pid),
em AS (
  SELECT pid AS plant_id_eia, plant_id_epa, emissions_unit_id_epa,
         CAST(op_date AS TIMESTAMP) + to_hours(CAST(op_hour - (epoch(jan1) - epoch(timezone(tz, jan1))) / 3600 AS BIGINT))
           AS operating_datetime_utc,
         CAST(year(op_date) AS INT) AS year, state, operating_time_hours,
         CASE WHEN gross_load_mw > 2000 THEN gross_load_mw / 1000 ELSE gross_load_mw END AS gross_load_mw,
         heat_content_mmbtu, co2_mass_tons, so2_mass_lbs, nox_mass_lbs
  FROM k)
SELECT plant_id_eia, plant_id_epa, emissions_unit_id_epa, operating_datetime_utc, year, state, co2_mass_tons
FROM em WHERE year IN (2022) AND state IN ('TX') AND plant_id_eia IN (3)
