-- Boiler-generator units: per plant, components of links, shared ids, unit ids and unit codes over all years.
WITH RECURSIVE lk AS (
  SELECT DISTINCT plant_id_eia, trim(boiler_id) AS boiler_id, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id,
         nullif(trim(unit_code), '') AS unit_code FROM boiler_generator_links),
g AS (SELECT DISTINCT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id, nullif(trim(unit_id_eia), '') AS unit_id_eia
      FROM generator_reports),
nodes AS (
  SELECT DISTINCT plant_id_eia, 'g|' || generator_id AS node FROM g WHERE generator_id IS NOT NULL
  UNION SELECT DISTINCT plant_id_eia, 'b|' || boiler_id FROM lk WHERE boiler_id IS NOT NULL
  UNION SELECT DISTINCT plant_id_eia, 'b|' || trim(boiler_id) FROM boiler_fuel WHERE trim(boiler_id) IS NOT NULL),
e1 AS (
  SELECT plant_id_eia, 'b|' || boiler_id AS a, 'g|' || generator_id AS b FROM lk
  WHERE boiler_id IS NOT NULL AND generator_id IS NOT NULL
  UNION SELECT n1.plant_id_eia, n1.node, 'g|' || substr(n1.node, 3) FROM nodes n1
  JOIN nodes n2 ON n1.plant_id_eia = n2.plant_id_eia AND n2.node = 'g|' || substr(n1.node, 3)
  WHERE starts_with(n1.node, 'b|')
  UNION SELECT plant_id_eia, 'g|' || generator_id, 'u|' || unit_id_eia FROM g WHERE unit_id_eia IS NOT NULL
  UNION SELECT plant_id_eia, 'b|' || boiler_id, 'c|' || unit_code FROM lk WHERE unit_code IS NOT NULL AND boiler_id IS NOT NULL
  UNION SELECT plant_id_eia, 'g|' || generator_id, 'c|' || unit_code FROM lk
  WHERE unit_code IS NOT NULL AND generator_id IS NOT NULL),
e AS (SELECT plant_id_eia, a, b FROM e1 UNION SELECT plant_id_eia, b, a FROM e1),
reach(plant_id_eia, node, root) AS (
  SELECT plant_id_eia, node, node FROM nodes
  UNION
  SELECT r.plant_id_eia, e.b, r.root FROM reach r JOIN e ON e.plant_id_eia = r.plant_id_eia AND e.a = r.node),
comp AS (SELECT plant_id_eia, node, min(root) AS c FROM reach GROUP BY 1, 2),
lab AS (SELECT n.plant_id_eia, n.node, comp.c FROM nodes n JOIN comp USING (plant_id_eia, node)),
per AS (SELECT plant_id_eia, c, min(substr(node, 3)) FILTER (WHERE starts_with(node, 'g|')) AS min_gen,
               min(substr(node, 3)) FILTER (WHERE starts_with(node, 'b|')) AS min_boiler
        FROM lab GROUP BY 1, 2),
num AS (SELECT plant_id_eia, c, CAST(row_number() OVER (PARTITION BY plant_id_eia
               ORDER BY min_gen IS NULL, min_gen, min_boiler) AS INT) AS unit_number FROM per)
SELECT lab.plant_id_eia, CASE WHEN starts_with(lab.node, 'g|') THEN 'generator' ELSE 'boiler' END AS node_type,
       substr(lab.node, 3) AS node_id, num.unit_number
FROM lab JOIN num USING (plant_id_eia, c)
