-- Boiler fuel per boiler, month, fuel and prime mover with duplicate keys merged.
WITH d AS (
  SELECT plant_id_eia, trim(boiler_id) AS boiler_id, report_date,
         nullif(upper(trim(energy_source_code)), '') AS energy_source_code,
         nullif(upper(trim(prime_mover_code)), '') AS prime_mover_code,
         fuel_consumed_units AS u, fuel_mmbtu_per_unit AS h, sulfur_content_pct AS s, ash_content_pct AS a
  FROM (SELECT DISTINCT * FROM boiler_fuel))
SELECT plant_id_eia, boiler_id, report_date, energy_source_code, prime_mover_code,
       sum(u) AS fuel_consumed_units,
       sum(CASE WHEN h IS NOT NULL AND u IS NOT NULL THEN h * u END)
         / nullif(sum(CASE WHEN h IS NOT NULL AND u IS NOT NULL THEN u END), 0) AS fuel_mmbtu_per_unit,
       sum(CASE WHEN s IS NOT NULL AND u IS NOT NULL THEN s * u END)
         / nullif(sum(CASE WHEN s IS NOT NULL AND u IS NOT NULL THEN u END), 0) AS sulfur_content_pct,
       sum(CASE WHEN a IS NOT NULL AND u IS NOT NULL THEN a * u END)
         / nullif(sum(CASE WHEN a IS NOT NULL AND u IS NOT NULL THEN u END), 0) AS ash_content_pct,
       sum(u * h) AS fuel_consumed_mmbtu
FROM d GROUP BY 1, 2, 3, 4, 5
