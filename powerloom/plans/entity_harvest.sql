-- Static records of generators, boilers and utilities: a value needs more than 70% of the entity's reports.
WITH r AS (
  SELECT 'generator' AS entity, plant_id_eia, generator_id AS raw_id, NULL::BIGINT AS utility_id_eia, report_year AS y,
         nullif(upper(trim(prime_mover_code)), '') AS pm, nullif(upper(trim(associated_combined_heat_power)), '') AS chp, NULL AS name
  FROM (SELECT DISTINCT * FROM generator_reports)
  UNION ALL SELECT 'generator', plant_id_eia, generator_id, NULL, report_year, NULL, NULL, NULL FROM ownership_reports
  UNION ALL SELECT 'generator', plant_id_eia, generator_id, NULL, report_year, NULL, NULL, NULL FROM boiler_generator_links
  UNION ALL SELECT 'generator', plant_id_eia, generator_id, NULL, year(report_date), NULL, NULL, NULL FROM generator_output
  UNION ALL SELECT 'boiler', plant_id_eia, boiler_id, NULL, report_year, NULL, NULL, NULL FROM boiler_generator_links
  UNION ALL SELECT 'boiler', plant_id_eia, boiler_id, NULL, year(report_date), nullif(upper(trim(prime_mover_code)), ''), NULL, NULL
            FROM (SELECT DISTINCT * FROM boiler_fuel)
  UNION ALL SELECT 'utility', NULL, NULL, utility_id_eia, report_year, NULL, NULL,
                   nullif(trim(regexp_replace(lower(regexp_replace(utility_name, '\p{Cc}', ' ', 'g')), '[\s\p{Z}]+', ' ', 'g')), '')
            FROM (SELECT DISTINCT * FROM plant_reports)
  UNION ALL SELECT 'utility', NULL, NULL, utility_id_eia, report_year, NULL, NULL, NULL FROM generator_reports
  UNION ALL SELECT 'utility', NULL, NULL, utility_id_eia, report_year, NULL, NULL, NULL FROM ownership_reports
  UNION ALL SELECT 'utility', NULL, NULL, utility_id_eia, report_year, NULL, NULL, NULL FROM utility_sales_wide),
c AS (
  SELECT *, CASE WHEN entity = 'generator' AND regexp_full_match(trim(raw_id), '0+\d+') THEN regexp_replace(trim(raw_id), '^0+', '')
                 ELSE trim(raw_id) END AS equipment_id
  FROM r WHERE CASE entity WHEN 'utility' THEN utility_id_eia IS NOT NULL ELSE plant_id_eia IS NOT NULL AND raw_id IS NOT NULL END),
g AS (
  SELECT entity, plant_id_eia, equipment_id, utility_id_eia, mode(pm) AS pm, mode(chp) AS chp, mode(name) AS name,
         min(y) AS first_year, max(y) AS last_year
  FROM c GROUP BY ALL)
SELECT g.entity, g.plant_id_eia, g.equipment_id, g.utility_id_eia,
       CASE WHEN count(*) FILTER (c.pm = g.pm) > 0.7 * count(c.pm) THEN g.pm END AS prime_mover_code,
       CASE WHEN count(*) FILTER (c.chp = g.chp) > 0.7 * count(c.chp) THEN g.chp END AS associated_combined_heat_power,
       CASE WHEN count(*) FILTER (c.name = g.name) > 0.7 * count(c.name) THEN g.name END AS utility_name,
       g.first_year::INT AS first_year, g.last_year::INT AS last_year
FROM g JOIN c ON g.entity = c.entity AND g.plant_id_eia IS NOT DISTINCT FROM c.plant_id_eia
             AND g.equipment_id IS NOT DISTINCT FROM c.equipment_id AND g.utility_id_eia IS NOT DISTINCT FROM c.utility_id_eia
GROUP BY g.entity, g.plant_id_eia, g.equipment_id, g.utility_id_eia, g.pm, g.chp, g.name, g.first_year, g.last_year
