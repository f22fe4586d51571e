-- Latest submission per unit-hour of the emissions stream.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id_epa, emissions_unit_id_epa, op_date, op_hour
                               ORDER BY submitted_at DESC, gross_load_mw, heat_content_mmbtu, co2_mass_tons) AS rk
  FROM unit_emissions_hourly)
SELECT plant_id_epa, emissions_unit_id_epa, op_date, op_hour, submitted_at, gross_load_mw, heat_content_mmbtu,
       co2_mass_tons
FROM r WHERE rk = 1
