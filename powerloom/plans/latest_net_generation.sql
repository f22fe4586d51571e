-- Monthly generator output with final filings replacing provisional ones.
WITH d AS (
  SELECT DISTINCT plant_id_eia, trim(generator_id) AS generator_id, report_date, net_generation_mwh, data_maturity
  FROM generator_output),
r AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id_eia, generator_id, report_date ORDER BY
            CASE data_maturity WHEN 'final' THEN 0 WHEN 'provisional' THEN 1 ELSE 2 END,
            net_generation_mwh IS NULL, net_generation_mwh) AS rk
  FROM d)
SELECT plant_id_eia, generator_id, report_date, net_generation_mwh, data_maturity FROM r WHERE rk = 1
