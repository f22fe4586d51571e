-- Monthly heat rate of each boiler-generator unit, copied to the unit's generators.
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
               ORDER BY min_gen IS NULL, min_gen, min_boiler) AS INT) AS unit_number FROM per),
units AS (SELECT lab.plant_id_eia, CASE WHEN starts_with(lab.node, 'g|') THEN 'generator' ELSE 'boiler' END AS node_type,
       substr(lab.node, 3) AS node_id, num.unit_number
FROM lab JOIN num USING (plant_id_eia, c)),
bd AS (
  SELECT plant_id_eia, trim(boiler_id) AS boiler_id, report_date,
         nullif(upper(trim(energy_source_code)), '') AS energy_source_code,
         nullif(upper(trim(prime_mover_code)), '') AS prime_mover_code,
         fuel_consumed_units AS u, fuel_mmbtu_per_unit AS h, sulfur_content_pct AS s, ash_content_pct AS a
  FROM (SELECT DISTINCT * FROM boiler_fuel)),
bfj AS (SELECT plant_id_eia, boiler_id, report_date, energy_source_code, prime_mover_code,
       sum(u) AS fuel_consumed_units,
       sum(CASE WHEN h IS NOT NULL AND u IS NOT NULL THEN h * u END)
         / nullif(sum(CASE WHEN h IS NOT NULL AND u IS NOT NULL THEN u END), 0) AS fuel_mmbtu_per_unit,
       sum(CASE WHEN s IS NOT NULL AND u IS NOT NULL THEN s * u END)
         / nullif(sum(CASE WHEN s IS NOT NULL AND u IS NOT NULL THEN u END), 0) AS sulfur_content_pct,
       sum(CASE WHEN a IS NOT NULL AND u IS NOT NULL THEN a * u END)
         / nullif(sum(CASE WHEN a IS NOT NULL AND u IS NOT NULL THEN u END), 0) AS ash_content_pct,
       sum(u * h) AS fuel_consumed_mmbtu
FROM bd GROUP BY 1, 2, 3, 4, 5),
nd AS (
  SELECT DISTINCT plant_id_eia, trim(generator_id) AS generator_id, report_date, net_generation_mwh, data_maturity
  FROM generator_output),
nr AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id_eia, generator_id, report_date ORDER BY
            CASE data_maturity WHEN 'final' THEN 0 WHEN 'provisional' THEN 1 ELSE 2 END,
            net_generation_mwh IS NULL, net_generation_mwh) AS rk2
  FROM nd),
net AS (SELECT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id, report_date, net_generation_mwh
        FROM nr WHERE rk2 = 1),
gu AS (SELECT plant_id_eia, node_id AS generator_id, unit_number FROM units WHERE node_type = 'generator'),
bu AS (SELECT plant_id_eia, node_id AS boiler_id, unit_number FROM units WHERE node_type = 'boiler'),
ug AS (SELECT n.plant_id_eia, gu.unit_number, n.report_date, sum(n.net_generation_mwh) AS net_generation_mwh
       FROM net n JOIN gu USING (plant_id_eia, generator_id) GROUP BY 1, 2, 3),
uf AS (SELECT b.plant_id_eia, bu.unit_number, b.report_date, sum(b.fuel_consumed_mmbtu) AS fuel_consumed_mmbtu
       FROM bfj b JOIN bu USING (plant_id_eia, boiler_id) GROUP BY 1, 2, 3),
un AS (SELECT plant_id_eia, unit_number, report_date, ug.net_generation_mwh, uf.fuel_consumed_mmbtu
       FROM ug FULL OUTER JOIN uf USING (plant_id_eia, unit_number, report_date))
SELECT un.plant_id_eia, gu.generator_id, un.unit_number, un.report_date, un.net_generation_mwh, un.fuel_consumed_mmbtu,
       un.fuel_consumed_mmbtu / nullif(un.net_generation_mwh, 0) AS heat_rate_mmbtu_mwh
FROM un JOIN gu USING (plant_id_eia, unit_number)
