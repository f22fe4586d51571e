-- Readable record id per cleaned generator-year.
WITH g AS (
  SELECT DISTINCT plant_id_eia,
         CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '')
              ELSE trim(generator_id) END AS generator_id, report_year
  FROM generator_reports)
SELECT concat_ws('_', CAST(plant_id_eia AS VARCHAR), generator_id, CAST(report_year AS VARCHAR), 'plant_gen')
         AS record_id, plant_id_eia, generator_id, report_year
FROM g WHERE plant_id_eia IS NOT NULL AND generator_id IS NOT NULL AND report_year IS NOT NULL
