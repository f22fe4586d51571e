-- Generator attributes pooled from every table with the generator key, one value per field or an error row.
WITH pooled AS (
  SELECT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id, CAST(utility_id_eia AS VARCHAR) AS u,
         nullif(upper(trim(prime_mover_code)), '') AS pm FROM generator_reports
  UNION ALL SELECT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END, CAST(utility_id_eia AS VARCHAR), NULL FROM ownership_reports
  UNION ALL SELECT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END, NULL, NULL FROM boiler_generator_links
  UNION ALL SELECT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END, NULL, NULL FROM generator_output),
l AS (
  SELECT plant_id_eia, generator_id, 'utility_id_eia' AS field, u AS v FROM pooled
  UNION ALL SELECT plant_id_eia, generator_id, 'prime_mover_code', pm FROM pooled),
f AS (
  SELECT plant_id_eia, generator_id, field, count(DISTINCT v) AS n, min(v) AS only,
         array_to_string(list_sort(list_distinct(list(v) FILTER (WHERE v IS NOT NULL))), ',') AS vals
  FROM l GROUP BY 1, 2, 3),
ids AS (SELECT DISTINCT plant_id_eia, generator_id FROM pooled)
SELECT 'value' AS kind, i.plant_id_eia, i.generator_id, CAST(NULL AS VARCHAR) AS field,
       CAST(max(CASE WHEN f.field = 'utility_id_eia' AND f.n = 1 THEN f.only END) AS BIGINT) AS utility_id_eia,
       max(CASE WHEN f.field = 'prime_mover_code' AND f.n = 1 THEN f.only END) AS prime_mover_code,
       CAST(NULL AS VARCHAR) AS "values"
FROM ids i LEFT JOIN f USING (plant_id_eia, generator_id)
GROUP BY i.plant_id_eia, i.generator_id
UNION ALL
SELECT 'error', plant_id_eia, generator_id, field, NULL, NULL, vals FROM f WHERE n > 1
