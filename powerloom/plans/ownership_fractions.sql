-- Ownership shares as fractions of one; generator-years filed in percent divided by 100.
WITH o AS (
  SELECT plant_id_eia,
         CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '')
              ELSE trim(generator_id) END AS generator_id,
         report_year, owner_utility_id_eia, max(fraction_owned) AS f
  FROM (SELECT DISTINCT * FROM ownership_reports) GROUP BY 1, 2, 3, 4),
s AS (
  SELECT *, CASE WHEN sum(f) OVER (PARTITION BY plant_id_eia, generator_id, report_year) > 1.5 THEN f / 100
                 ELSE f END AS f2
  FROM o),
b AS (SELECT *, CASE WHEN f2 >= 0 AND f2 <= 1 THEN f2 END AS fraction_owned FROM s)
SELECT plant_id_eia, generator_id, report_year, owner_utility_id_eia, fraction_owned,
       sum(fraction_owned) OVER (PARTITION BY plant_id_eia, generator_id, report_year) AS share_sum
FROM b
