-- Plants whose normalized reliability region differs across years.
WITH t AS (
  SELECT plant_id_eia, nerc_region, unnest(regexp_extract_all(upper(nerc_region), '[A-Za-z]+')) AS tok
  FROM (SELECT DISTINCT plant_id_eia, nerc_region FROM plant_reports WHERE nerc_region IS NOT NULL)),
n AS (
  SELECT plant_id_eia, nerc_region,
         array_to_string(list_sort(list_distinct(list(CASE WHEN tok IN ('TRE', 'SERC', 'RFC', 'MRO', 'WECC', 'NPCC',
                 'SPP', 'FRCC', 'HICC', 'ASCC') THEN tok ELSE 'UNK' END))), '_') AS r
  FROM t GROUP BY 1, 2),
d AS (SELECT DISTINCT plant_id_eia, r FROM n)
SELECT plant_id_eia, count(*) AS n_values, array_to_string(list_sort(list(r)), ',') AS regions
FROM d GROUP BY 1 HAVING count(*) > 1
