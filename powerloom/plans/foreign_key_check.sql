-- Child keys with no parent row across the survey tables, ids cleaned as in the generator survey.
WITH pg AS (SELECT DISTINCT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id, report_year FROM generator_reports),
pp AS (SELECT DISTINCT plant_id_eia, report_year FROM plant_reports),
c1 AS (SELECT 'generator_reports' AS child_table, 'plant_reports' AS parent_table, plant_id_eia,
              CAST(NULL AS VARCHAR) AS generator_id, report_year FROM (SELECT DISTINCT * FROM generator_reports)),
c2 AS (SELECT 'fuel_deliveries', 'plant_reports', plant_id_eia, CAST(NULL AS VARCHAR),
              CAST(year(report_date) AS INT) FROM (SELECT DISTINCT * FROM fuel_deliveries)),
c3 AS (SELECT 'ownership_reports' AS child_table, 'generator_reports' AS parent_table, plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id,
       report_year FROM (SELECT DISTINCT * FROM ownership_reports)),
c4 AS (SELECT 'boiler_generator_links', 'generator_reports', plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END, report_year
       FROM (SELECT DISTINCT * FROM boiler_generator_links)),
c5 AS (SELECT 'generator_output', 'generator_reports', plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END,
              CAST(year(report_date) AS INT) FROM (SELECT DISTINCT * FROM generator_output)),
plant_level AS (SELECT * FROM c1 UNION ALL SELECT * FROM c2),
gen_level AS (SELECT * FROM c3 UNION ALL SELECT * FROM c4 UNION ALL SELECT * FROM c5)
SELECT child_table, parent_table, plant_id_eia, generator_id, report_year, count(*) AS n_rows
FROM plant_level p
WHERE plant_id_eia IS NOT NULL AND report_year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pp WHERE pp.plant_id_eia = p.plant_id_eia AND pp.report_year = p.report_year)
GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT child_table, parent_table, plant_id_eia, generator_id, report_year, count(*)
FROM gen_level c
WHERE plant_id_eia IS NOT NULL AND generator_id IS NOT NULL AND report_year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pg WHERE pg.plant_id_eia = c.plant_id_eia AND pg.generator_id = c.generator_id
                  AND pg.report_year = c.report_year)
GROUP BY 1, 2, 3, 4, 5
