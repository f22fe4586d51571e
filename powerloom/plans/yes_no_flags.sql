-- Cogeneration flag per plant-year and whether any generator is combined heat and power.
WITH p AS (
  SELECT plant_id_eia, report_year,
         bool_or(CASE upper(trim(ferc_cogen_status)) WHEN 'Y' THEN true WHEN 'N' THEN false END) AS cogen
  FROM plant_reports GROUP BY 1, 2),
g AS (
  SELECT plant_id_eia, report_year,
         bool_or(CASE upper(trim(associated_combined_heat_power)) WHEN 'Y' THEN true WHEN 'N' THEN false END) AS chp_any
  FROM generator_reports GROUP BY 1, 2)
SELECT p.plant_id_eia, p.report_year, p.cogen, g.chp_any
FROM p LEFT JOIN g USING (plant_id_eia, report_year)
