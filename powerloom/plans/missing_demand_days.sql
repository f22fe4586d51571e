-- Respondent-years of the daily demand filing lacking calendar days, with the number missing.
WITH d AS (
  SELECT DISTINCT respondent_id, report_year,
         strptime(regexp_extract(report_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), '%m/%d/%Y')::DATE AS d
  FROM demand_hourly_wide),
n AS (SELECT respondent_id, report_year, count(*) AS n_days FROM d GROUP BY 1, 2)
SELECT respondent_id, report_year,
       CAST(make_date(report_year + 1, 1, 1) - make_date(report_year, 1, 1) AS INT) - n_days AS n_missing_days
FROM n WHERE CAST(make_date(report_year + 1, 1, 1) - make_date(report_year, 1, 1) AS INT) - n_days > 0
