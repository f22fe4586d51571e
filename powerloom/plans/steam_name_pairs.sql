-- All record pairs of one utility in different years with name 3-gram Jaccard of at least 0.6 (brute force).
WITH steam AS (
  SELECT record_id, report_year, utility_id_ferc1,
         trim(regexp_replace(regexp_replace(lower(regexp_replace(strip_accents(regexp_replace(
           coalesce(plant_name_ferc1, ''), '\p{Zs}', ' ', 'g')), '[^\x00-\x7F]', '', 'g')), '[$?={}\x00\x02]', '', 'g'),
           '\s+', ' ', 'g')) AS plant_name
  FROM ferc_steam_plants
  WHERE NOT (starts_with(lower(trim(plant_name_ferc1)), 'total') AND capacity_mw IS NULL
             AND net_generation_mwh IS NULL AND capex_total IS NULL)),
g AS (
  SELECT *, list_distinct(list_transform(range(1, length(' ' || plant_name || ' ') - 1),
                                         lambda i: substr(' ' || plant_name || ' ', i, 3))) AS grams
  FROM steam),
p AS (
  SELECT a.record_id AS record_id_a, b.record_id AS record_id_b, a.utility_id_ferc1,
         len(list_intersect(a.grams, b.grams)) / len(list_distinct(list_concat(a.grams, b.grams))) AS similarity
  FROM g a JOIN g b ON a.utility_id_ferc1 = b.utility_id_ferc1 AND a.record_id < b.record_id
                   AND a.report_year != b.report_year
  WHERE len(a.grams) > 0 AND len(b.grams) > 0)
SELECT * FROM p WHERE similarity >= 0.6
