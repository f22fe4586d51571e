-- Monthly and yearly generator tables within 2019-03-01 and 2020-12-31, tagged by source.
SELECT 'generator_output' AS source, plant_id_eia, generator_id, report_date AS period_date, net_generation_mwh,
       CAST(NULL AS DOUBLE) AS capacity_mw
FROM generator_output WHERE report_date BETWEEN DATE '2019-03-01' AND DATE '2020-12-31'
UNION ALL
SELECT 'generator_reports', plant_id_eia, generator_id, make_date(report_year, 1, 1), CAST(NULL AS DOUBLE), capacity_mw
FROM generator_reports WHERE report_year BETWEEN 2019 AND 2020
