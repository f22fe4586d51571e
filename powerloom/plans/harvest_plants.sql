-- One record per plant from its distinct yearly reports by consistency votes.
WITH r AS (SELECT DISTINCT * FROM plant_reports),
c AS (
  SELECT plant_id_eia, report_year,
         nullif(trim(regexp_replace(lower(regexp_replace(plant_name, '\p{Cc}', '', 'g')), '[\s\p{Z}]+', ' ', 'g')), '')
           AS plant_name,
         nullif(upper(trim(state)), '') AS state,
         CAST(round(latitude, 2) AS VARCHAR) AS latitude, CAST(round(longitude, 2) AS VARCHAR) AS longitude,
         nullif(trim(timezone), '') AS timezone
  FROM r),
l AS (
  SELECT plant_id_eia, report_year, 'plant_name' AS attr, plant_name AS v FROM c
  UNION ALL SELECT plant_id_eia, report_year, 'state', state FROM c
  UNION ALL SELECT plant_id_eia, report_year, 'latitude', latitude FROM c
  UNION ALL SELECT plant_id_eia, report_year, 'longitude', longitude FROM c
  UNION ALL SELECT plant_id_eia, report_year, 'timezone', timezone FROM c),
v AS (
  SELECT plant_id_eia, attr, v, count(*) AS n, max(report_year) AS latest
  FROM l WHERE v IS NOT NULL GROUP BY 1, 2, 3),
w AS (
  SELECT *, sum(n) OVER (PARTITION BY plant_id_eia, attr) AS tot,
         row_number() OVER (PARTITION BY plant_id_eia, attr ORDER BY n DESC, latest DESC, v) AS rk
  FROM v),
best AS (
  SELECT plant_id_eia, attr, CASE WHEN attr = 'plant_name' OR n > 0.7 * tot THEN v END AS v
  FROM w WHERE rk = 1),
np AS (SELECT plant_id_eia, count(*) AS n_reports FROM r GROUP BY 1)
SELECT np.plant_id_eia,
       max(CASE WHEN attr = 'plant_name' THEN v END) AS plant_name,
       max(CASE WHEN attr = 'state' THEN v END) AS state,
       CAST(max(CASE WHEN attr = 'latitude' THEN v END) AS DOUBLE) AS latitude,
       CAST(max(CASE WHEN attr = 'longitude' THEN v END) AS DOUBLE) AS longitude,
       max(CASE WHEN attr = 'timezone' THEN v END) AS timezone,
       np.n_reports
FROM np LEFT JOIN best USING (plant_id_eia)
GROUP BY np.plant_id_eia, np.n_reports
