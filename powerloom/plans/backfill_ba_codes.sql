-- Missing balancing authority codes filled from the plant's nearest later year.
WITH p AS (
  SELECT plant_id_eia, report_year, max(nullif(upper(trim(balancing_authority_code)), '')) AS code
  FROM plant_reports GROUP BY 1, 2),
f AS (
  SELECT *, first_value(code IGNORE NULLS) OVER (PARTITION BY plant_id_eia ORDER BY report_year
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM p)
SELECT plant_id_eia, report_year, coalesce(code, later) AS balancing_authority_code,
       (code IS NULL AND later IS NOT NULL) AS backfilled
FROM f
