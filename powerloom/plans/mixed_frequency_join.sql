-- Annual plant attributes attached to every monthly generator output row by plant and year.
WITH p AS (
  SELECT plant_id_eia, report_year, min({'plant_name': plant_name, 'state': state, 'utility_id_eia': utility_id_eia})
           AS a
  FROM plant_reports GROUP BY 1, 2)
SELECT o.plant_id_eia, o.generator_id, o.report_date, o.net_generation_mwh,
       p.a.plant_name AS plant_name, p.a.state AS state, p.a.utility_id_eia AS utility_id_eia
FROM generator_output o LEFT JOIN p ON o.plant_id_eia = p.plant_id_eia AND year(o.report_date) = p.report_year
