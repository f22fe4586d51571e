-- Annual energy, peak and mean hourly demand per respondent and year.
WITH d AS (SELECT DISTINCT respondent_id, report_year, report_date, timezone, hour01, hour02, hour03, hour04, hour05, hour06, hour07, hour08, hour09, hour10, hour11, hour12, hour13, hour14, hour15, hour16, hour17, hour18, hour19, hour20, hour21, hour22, hour23, hour24
           FROM demand_hourly_wide),
l AS (
  SELECT respondent_id, report_year, report_date, timezone, 0 AS hour, hour01 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 1 AS hour, hour02 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 2 AS hour, hour03 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 3 AS hour, hour04 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 4 AS hour, hour05 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 5 AS hour, hour06 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 6 AS hour, hour07 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 7 AS hour, hour08 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 8 AS hour, hour09 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 9 AS hour, hour10 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 10 AS hour, hour11 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 11 AS hour, hour12 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 12 AS hour, hour13 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 13 AS hour, hour14 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 14 AS hour, hour15 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 15 AS hour, hour16 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 16 AS hour, hour17 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 17 AS hour, hour18 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 18 AS hour, hour19 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 19 AS hour, hour20 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 20 AS hour, hour21 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 21 AS hour, hour22 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 22 AS hour, hour23 AS v FROM d
  UNION ALL SELECT respondent_id, report_year, report_date, timezone, 23 AS hour, hour24 AS v FROM d),
t AS (
  SELECT respondent_id, report_year, v, hour,
         strptime(regexp_extract(report_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), '%m/%d/%Y')::DATE AS local_date,
         CASE upper(trim(timezone)) WHEN 'EST' THEN -5 WHEN 'EDT' THEN -5 WHEN 'EASTERN' THEN -5
              WHEN 'CST' THEN -6 WHEN 'CDT' THEN -6 WHEN 'CENTRAL' THEN -6 WHEN 'CS' THEN -6
              WHEN 'MST' THEN -7 WHEN 'MDT' THEN -7 WHEN 'MOUNTAIN' THEN -7
              WHEN 'PST' THEN -8 WHEN 'PDT' THEN -8 WHEN 'PACIFIC' THEN -8 END AS off
  FROM l),
u AS (
  SELECT respondent_id, report_year, v, local_date, hour,
         CAST(local_date AS TIMESTAMP) + to_hours(hour - off) AS utc_datetime
  FROM t),
k AS (
  SELECT *, row_number() OVER (PARTITION BY respondent_id, utc_datetime ORDER BY local_date, hour, v) AS rk FROM u),
s AS (SELECT respondent_id, report_year, sum(v) AS tot FROM k WHERE rk = 1 GROUP BY 1, 2),
hourly AS (
  SELECT k.respondent_id, k.report_year, k.utc_datetime,
         CASE WHEN s.tot < 0 THEN -k.v ELSE k.v END AS demand_mwh
  FROM k JOIN s USING (respondent_id, report_year) WHERE rk = 1)
SELECT respondent_id, report_year, sum(demand_mwh) AS demand_mwh, max(demand_mwh) AS peak_demand_mw,
       avg(demand_mwh) AS mean_demand_mw, count(demand_mwh) AS n_hours
FROM hourly GROUP BY 1, 2
