-- Fuel reported once a year (January or December) spread evenly over the twelve months.
WITH d AS (
  SELECT plant_id_eia, trim(boiler_id) AS boiler_id, report_date,
         nullif(upper(trim(energy_source_code)), '') AS energy_source_code,
         nullif(upper(trim(prime_mover_code)), '') AS prime_mover_code,
         fuel_consumed_units AS u, fuel_mmbtu_per_unit AS h, sulfur_content_pct AS s, ash_content_pct AS a
  FROM (SELECT DISTINCT * FROM boiler_fuel)),
bfj AS (
SELECT plant_id_eia, boiler_id, report_date, energy_source_code, prime_mover_code,
       sum(u) AS fuel_consumed_units,
       sum(CASE WHEN h IS NOT NULL AND u IS NOT NULL THEN h * u END)
         / nullif(sum(CASE WHEN h IS NOT NULL AND u IS NOT NULL THEN u END), 0) AS fuel_mmbtu_per_unit,
       sum(CASE WHEN s IS NOT NULL AND u IS NOT NULL THEN s * u END)
         / nullif(sum(CASE WHEN s IS NOT NULL AND u IS NOT NULL THEN u END), 0) AS sulfur_content_pct,
       sum(CASE WHEN a IS NOT NULL AND u IS NOT NULL THEN a * u END)
         / nullif(sum(CASE WHEN a IS NOT NULL AND u IS NOT NULL THEN u END), 0) AS ash_content_pct,
       sum(u * h) AS fuel_consumed_mmbtu
FROM d GROUP BY 1, 2, 3, 4, 5),
y AS (
  SELECT *, year(report_date) AS yr FROM bfj),
st AS (
  SELECT plant_id_eia, boiler_id, energy_source_code, prime_mover_code, yr,
         count(*) FILTER (WHERE fuel_consumed_units IS NOT NULL AND fuel_consumed_units != 0) AS nz,
         max(CASE WHEN fuel_consumed_units IS NOT NULL AND fuel_consumed_units != 0 THEN month(report_date) END) AS mon,
         sum(fuel_consumed_units) AS tu, sum(fuel_consumed_mmbtu) AS tm
  FROM y GROUP BY 1, 2, 3, 4, 5),
yearly AS (SELECT * FROM st WHERE nz = 1 AND mon IN (1, 12))
SELECT y.plant_id_eia, y.boiler_id, y.report_date, y.energy_source_code, y.prime_mover_code, y.fuel_consumed_units,
       y.fuel_consumed_mmbtu, false AS spread
FROM y WHERE NOT EXISTS (SELECT 1 FROM yearly s WHERE s.plant_id_eia = y.plant_id_eia AND s.boiler_id = y.boiler_id
       AND s.energy_source_code IS NOT DISTINCT FROM y.energy_source_code
       AND s.prime_mover_code IS NOT DISTINCT FROM y.prime_mover_code AND s.yr = y.yr)
UNION ALL
SELECT s.plant_id_eia, s.boiler_id, make_date(s.yr, m.m, 1), s.energy_source_code, s.prime_mover_code, s.tu / 12,
       s.tm / 12, true
FROM yearly s, (SELECT unnest(range(1, 13)) AS m) m
