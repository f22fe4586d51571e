-- Owner capacity at plant, prime mover, fuel and generator levels.
WITH c AS (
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
         list_count([CAST(generator_reports.utility_id_eia AS VARCHAR), CAST(generator_reports.summer_capacity_mw AS VARCHAR), CAST(generator_reports.energy_source_code_2 AS VARCHAR), CAST(generator_reports.energy_source_code_3 AS VARCHAR), CAST(generator_reports.energy_source_code_4 AS VARCHAR), CAST(generator_reports.energy_source_code_5 AS VARCHAR), CAST(generator_reports.energy_source_code_6 AS VARCHAR), CAST(generator_reports.generator_operating_date AS VARCHAR), CAST(generator_reports.unit_id_eia AS VARCHAR), CAST(generator_reports.technology_description AS VARCHAR), CAST(generator_reports.associated_combined_heat_power AS VARCHAR), CAST(generator_reports.source_page AS VARCHAR)]) AS n_filed, utility_id_eia,
         nullif(upper(trim(energy_source_code_2)), '') AS energy_source_code_2,
         nullif(upper(trim(energy_source_code_3)), '') AS energy_source_code_3,
         nullif(upper(trim(energy_source_code_4)), '') AS energy_source_code_4,
         nullif(upper(trim(energy_source_code_5)), '') AS energy_source_code_5,
         nullif(upper(trim(energy_source_code_6)), '') AS energy_source_code_6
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
o AS (
  SELECT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id,
         report_year, owner_utility_id_eia, max(fraction_owned) AS f
  FROM (SELECT DISTINCT * FROM ownership_reports) GROUP BY 1, 2, 3, 4),
s AS (
  SELECT *, CASE WHEN sum(f) OVER (PARTITION BY plant_id_eia, generator_id, report_year) > 1.5 THEN f / 100
                 ELSE f END AS f2
  FROM o),
fr AS (SELECT *, CASE WHEN f2 >= 0 AND f2 <= 1 THEN f2 END AS fraction_owned FROM s),
owned AS (
  SELECT g.plant_id_eia, g.generator_id, g.report_year,
         CASE WHEN fr.plant_id_eia IS NOT NULL THEN fr.owner_utility_id_eia ELSE g.utility_id_eia END
           AS owner_utility_id_eia,
         t.ownership_record_type,
         CASE WHEN t.ownership_record_type = 'total' THEN 1.0
              WHEN fr.plant_id_eia IS NOT NULL THEN fr.fraction_owned ELSE 1.0 END AS fraction_owned,
         CASE WHEN t.ownership_record_type = 'total' THEN g.capacity_mw
              WHEN fr.plant_id_eia IS NOT NULL THEN g.capacity_mw * fr.fraction_owned ELSE g.capacity_mw END
           AS capacity_mw,
         g.prime_mover_code, g.energy_source_code_1
  FROM gens g LEFT JOIN fr USING (plant_id_eia, generator_id, report_year)
  CROSS JOIN (VALUES ('owned'), ('total')) t(ownership_record_type))
SELECT 'plant' AS plant_part, plant_id_eia, report_year, owner_utility_id_eia, ownership_record_type,
       CAST(NULL AS VARCHAR) AS part_value, sum(capacity_mw) AS capacity_mw, count(DISTINCT generator_id) AS n_generators
FROM owned GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'plant_prime_mover', plant_id_eia, report_year, owner_utility_id_eia, ownership_record_type, prime_mover_code,
       sum(capacity_mw), count(DISTINCT generator_id)
FROM owned GROUP BY 2, 3, 4, 5, 6
UNION ALL
SELECT 'plant_fuel', plant_id_eia, report_year, owner_utility_id_eia, ownership_record_type, energy_source_code_1,
       sum(capacity_mw), count(DISTINCT generator_id)
FROM owned GROUP BY 2, 3, 4, 5, 6
UNION ALL
SELECT 'plant_gen', plant_id_eia, report_year, owner_utility_id_eia, ownership_record_type, generator_id,
       sum(capacity_mw), count(DISTINCT generator_id)
FROM owned GROUP BY 2, 3, 4, 5, 6
