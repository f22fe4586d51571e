-- Sub-plants: connected groups of emission units and generators per EIA plant, numbered from 0.
WITH RECURSIVE d AS (
  SELECT DISTINCT plant_id_eia, plant_id_epa, emissions_unit_id_epa, generator_id FROM emission_unit_links
  WHERE plant_id_eia IS NOT NULL AND generator_id IS NOT NULL),
e AS (
  SELECT plant_id_eia, 'u|' || plant_id_epa || '|' || emissions_unit_id_epa AS a, 'g|' || generator_id AS b FROM d
  UNION SELECT plant_id_eia, 'g|' || generator_id, 'u|' || plant_id_epa || '|' || emissions_unit_id_epa FROM d),
reach(plant_id_eia, node, root) AS (
  SELECT DISTINCT plant_id_eia, a, a FROM e
  UNION
  SELECT r.plant_id_eia, e.b, r.root FROM reach r JOIN e ON e.plant_id_eia = r.plant_id_eia AND e.a = r.node),
comp AS (SELECT plant_id_eia, node, min(root) AS c FROM reach GROUP BY 1, 2),
mg AS (SELECT plant_id_eia, c, min(substr(node, 3)) FILTER (WHERE starts_with(node, 'g|')) AS min_gen FROM comp
       GROUP BY 1, 2),
num AS (SELECT plant_id_eia, c, CAST(row_number() OVER (PARTITION BY plant_id_eia ORDER BY min_gen, c) - 1 AS INT)
          AS subplant_id FROM mg)
SELECT d.plant_id_eia, d.plant_id_epa, d.emissions_unit_id_epa, d.generator_id, num.subplant_id
FROM d JOIN comp ON comp.plant_id_eia = d.plant_id_eia AND comp.node = 'g|' || d.generator_id
JOIN num ON num.plant_id_eia = comp.plant_id_eia AND num.c = comp.c
