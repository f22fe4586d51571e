-- Every respondent for every report year in the table, and whether it filed that year.
SELECT r.respondent_id, y.report_year,
       EXISTS (SELECT 1 FROM demand_hourly_wide d WHERE d.respondent_id = r.respondent_id
               AND d.report_year = y.report_year) AS has_data
FROM (SELECT DISTINCT respondent_id FROM demand_hourly_wide) r,
     (SELECT DISTINCT report_year FROM demand_hourly_wide) y
