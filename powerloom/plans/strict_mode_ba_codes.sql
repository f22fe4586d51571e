-- Most frequent balancing authority code per plant, with ties and weak majorities as errors.
WITH r AS (SELECT DISTINCT * FROM plant_reports),
c AS (
  SELECT plant_id_eia, nullif(upper(trim(balancing_authority_code)), '') AS code, count(*) AS n
  FROM r WHERE nullif(upper(trim(balancing_authority_code)), '') IS NOT NULL GROUP BY 1, 2),
a AS (
  SELECT plant_id_eia, sum(n) AS tot, max(n) AS top, count(*) AS n_values FROM c GROUP BY 1),
t AS (
  SELECT c.plant_id_eia, count(*) AS n_top, min(c.code) AS top_code
  FROM c JOIN a ON c.plant_id_eia = a.plant_id_eia AND c.n = a.top GROUP BY 1)
SELECT a.plant_id_eia,
       CASE WHEN t.n_top = 1 AND a.top / a.tot >= 0.5 THEN t.top_code END AS mode_value,
       a.n_values, a.top / a.tot AS share,
       CASE WHEN t.n_top > 1 THEN 'tie' WHEN a.top / a.tot < 0.5 THEN 'low_share' END AS error
FROM a JOIN t USING (plant_id_eia)
