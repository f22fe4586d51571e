-- Distinct utility-plant-year associations, labelled operator when the utility operates there.
WITH u AS (
  SELECT utility_id_eia, plant_id_eia, report_year, 1 AS op FROM plant_reports
  UNION ALL SELECT utility_id_eia, plant_id_eia, report_year, 1 FROM generator_reports
  UNION ALL SELECT utility_id_eia, plant_id_eia, report_year, 1 FROM ownership_reports
  UNION ALL SELECT owner_utility_id_eia, plant_id_eia, report_year, 0 FROM ownership_reports)
SELECT utility_id_eia, plant_id_eia, report_year, CASE WHEN max(op) = 1 THEN 'operator' ELSE 'owner' END AS role
FROM u WHERE utility_id_eia IS NOT NULL AND plant_id_eia IS NOT NULL AND report_year IS NOT NULL
GROUP BY 1, 2, 3
