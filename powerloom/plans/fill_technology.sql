-- Missing technology filled with the generator's most frequent value over its years.
WITH g AS (
  SELECT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id, report_year,
         max(CASE WHEN trim(technology_description) = '' THEN NULL ELSE technology_description END) AS tech
  FROM generator_reports GROUP BY 1, 2, 3),
v AS (
  SELECT plant_id_eia, generator_id, tech, count(*) AS n, max(report_year) AS latest
  FROM g WHERE tech IS NOT NULL GROUP BY 1, 2, 3),
u AS (
  SELECT plant_id_eia, generator_id, tech AS usual,
         row_number() OVER (PARTITION BY plant_id_eia, generator_id ORDER BY n DESC, latest DESC, tech) AS rk
  FROM v)
SELECT g.plant_id_eia, g.generator_id, g.report_year, coalesce(g.tech, u.usual) AS technology_description,
       (g.tech IS NULL AND u.usual IS NOT NULL) AS filled
FROM g LEFT JOIN (SELECT * FROM u WHERE rk = 1) u USING (plant_id_eia, generator_id)
