-- Each boiler-month's fuel split among its linked generators by capacity, equal shares without capacity.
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
c AS (
  SELECT plant_id_eia,
         CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '')
              ELSE trim(generator_id) END AS generator_id,
         report_year, make_date(report_year, 1, 1) AS report_date,
         CASE WHEN (CASE WHEN capacity_mw > 3000 THEN capacity_mw / 1000 ELSE capacity_mw END) < 0 THEN NULL
              WHEN capacity_mw > 3000 THEN capacity_mw / 1000 ELSE capacity_mw END AS capacity_mw,
         nullif(upper(trim(prime_mover_code)), '') AS prime_mover_code,
         nullif(upper(trim(energy_source_code_1)), '') AS energy_source_code_1,
         nullif(upper(trim(operational_status_code)), '') AS operational_status_code,
         CASE nullif(upper(trim(operational_status_code)), '') WHEN 'OP' THEN 'existing' WHEN 'SB' THEN 'existing'
              WHEN 'OS' THEN 'existing' WHEN 'RE' THEN 'retired' WHEN 'P' THEN 'proposed' WHEN 'V' THEN 'proposed'
              END AS operational_status,
         generator_retirement_date, data_maturity, generator_id AS filed_id,
         list_count([CAST(generator_reports.utility_id_eia AS VARCHAR), CAST(generator_reports.summer_capacity_mw AS VARCHAR), CAST(generator_reports.energy_source_code_2 AS VARCHAR), CAST(generator_reports.energy_source_code_3 AS VARCHAR), CAST(generator_reports.energy_source_code_4 AS VARCHAR), CAST(generator_reports.energy_source_code_5 AS VARCHAR), CAST(generator_reports.energy_source_code_6 AS VARCHAR), CAST(generator_reports.generator_operating_date AS VARCHAR), CAST(generator_reports.unit_id_eia AS VARCHAR), CAST(generator_reports.technology_description AS VARCHAR), CAST(generator_reports.associated_combined_heat_power AS VARCHAR), CAST(generator_reports.source_page AS VARCHAR)]) AS n_filed
  FROM generator_reports),
r AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id_eia, generator_id, report_year ORDER BY
      (CAST(plant_id_eia IS NOT NULL AS INT) + CAST(generator_id IS NOT NULL AS INT)
       + CAST(report_year IS NOT NULL AS INT) + CAST(report_date IS NOT NULL AS INT)
       + CAST(capacity_mw IS NOT NULL AS INT) + CAST(prime_mover_code IS NOT NULL AS INT)
       + CAST(energy_source_code_1 IS NOT NULL AS INT) + CAST(operational_status_code IS NOT NULL AS INT)
       + CAST(operational_status IS NOT NULL AS INT) + CAST(generator_retirement_date IS NOT NULL AS INT)
       + CAST(data_maturity IS NOT NULL AS INT) + n_filed) DESC,
      capacity_mw DESC NULLS LAST, filed_id) AS rk
  FROM c),
gens AS (SELECT * FROM r WHERE rk = 1),
lk AS (SELECT DISTINCT plant_id_eia, trim(boiler_id) AS boiler_id, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id, report_year
       FROM boiler_generator_links),
j AS (
  SELECT b.plant_id_eia, l.generator_id, b.report_date, b.energy_source_code, b.prime_mover_code, b.boiler_id,
         b.fuel_consumed_mmbtu, coalesce(g.capacity_mw, 0) AS cap
  FROM bfj b JOIN lk l ON b.plant_id_eia = l.plant_id_eia AND b.boiler_id = l.boiler_id
                      AND year(b.report_date) = l.report_year
  LEFT JOIN gens g ON l.plant_id_eia = g.plant_id_eia AND l.generator_id = g.generator_id
                  AND l.report_year = g.report_year),
s AS (
  SELECT *, CASE WHEN sum(cap) OVER w > 0 THEN cap / sum(cap) OVER w ELSE 1.0 / count(*) OVER w END AS share
  FROM j WINDOW w AS (PARTITION BY plant_id_eia, boiler_id, report_date, energy_source_code, prime_mover_code))
SELECT plant_id_eia, generator_id, report_date, energy_source_code, prime_mover_code,
       sum(share * fuel_consumed_mmbtu) AS fuel_consumed_mmbtu
FROM s GROUP BY 1, 2, 3, 4, 5
