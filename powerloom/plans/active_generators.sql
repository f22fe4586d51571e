-- Generators operating, retiring in the year, or still reporting output.
WITH c AS (
  SELECT plant_id_eia,
         CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '')
              ELSE trim(generator_id) END AS generator_id,
         report_year, make_date(report_year, 1, 1) AS report_date,
         CASE WHEN (CASE WHEN capacity_mw > 3000 THEN capacity_mw / 1000 ELSE capacity_mw END) < 0 THEN NULL
              WHEN capacity_mw > 3000 THEN capacity_mw / 1000 ELSE capacity_mw END AS capacity_mw,
         nullif(upper(trim(prime_mover_code)), '') AS prime_mover_code,
         nullif(upper(trim(energy_source_code_1)), '') AS energy_source_code_1,
         nullif(upper(trim(operational_status_code)), '') AS operational_status_code,
         CASE nullif(upper(trim(operational_status_code)), '') WHEN 'OP' THEN 'existing' WHEN 'SB' THEN 'existing'
              WHEN 'OS' THEN 'existing' WHEN 'RE' THEN 'retired' WHEN 'P' THEN 'proposed' WHEN 'V' THEN 'proposed'
              END AS operational_status,
         generator_retirement_date, data_maturity, generator_id AS filed_id,
         list_count([CAST(generator_reports.utility_id_eia AS VARCHAR), CAST(generator_reports.summer_capacity_mw AS VARCHAR), CAST(generator_reports.energy_source_code_2 AS VARCHAR), CAST(generator_reports.energy_source_code_3 AS VARCHAR), CAST(generator_reports.energy_source_code_4 AS VARCHAR), CAST(generator_reports.energy_source_code_5 AS VARCHAR), CAST(generator_reports.energy_source_code_6 AS VARCHAR), CAST(generator_reports.generator_operating_date AS VARCHAR), CAST(generator_reports.unit_id_eia AS VARCHAR), CAST(generator_reports.technology_description AS VARCHAR), CAST(generator_reports.associated_combined_heat_power AS VARCHAR), CAST(generator_reports.source_page AS VARCHAR)]) AS n_filed, utility_id_eia,
         nullif(upper(trim(energy_source_code_2)), '') AS energy_source_code_2,
         nullif(upper(trim(energy_source_code_3)), '') AS energy_source_code_3,
         nullif(upper(trim(energy_source_code_4)), '') AS energy_source_code_4,
         nullif(upper(trim(energy_source_code_5)), '') AS energy_source_code_5,
         nullif(upper(trim(energy_source_code_6)), '') AS energy_source_code_6
  FROM generator_reports),
r AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id_eia, generator_id, report_year ORDER BY
      (CAST(plant_id_eia IS NOT NULL AS INT) + CAST(generator_id IS NOT NULL AS INT)
       + CAST(report_year IS NOT NULL AS INT) + CAST(report_date IS NOT NULL AS INT)
       + CAST(capacity_mw IS NOT NULL AS INT) + CAST(prime_mover_code IS NOT NULL AS INT)
       + CAST(energy_source_code_1 IS NOT NULL AS INT) + CAST(operational_status_code IS NOT NULL AS INT)
       + CAST(operational_status IS NOT NULL AS INT) + CAST(generator_retirement_date IS NOT NULL AS INT)
       + CAST(data_maturity IS NOT NULL AS INT) + n_filed) DESC,
      capacity_mw DESC NULLS LAST, filed_id) AS rk
  FROM c),
gens AS (SELECT * FROM r WHERE rk = 1),
rep AS (
  SELECT DISTINCT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id, CAST(year(report_date) AS INT) AS report_year
  FROM generator_output WHERE net_generation_mwh IS NOT NULL AND net_generation_mwh != 0),
k AS (
  SELECT g.plant_id_eia, g.generator_id, g.report_year, g.operational_status,
         CASE WHEN g.operational_status = 'existing' THEN 'existing'
              WHEN g.operational_status = 'retired' AND year(g.generator_retirement_date) >= g.report_year
                THEN 'retiring'
              WHEN rep.plant_id_eia IS NOT NULL THEN 'reporting' END AS reason
  FROM gens g LEFT JOIN rep USING (plant_id_eia, generator_id, report_year))
SELECT * FROM k WHERE reason IS NOT NULL
