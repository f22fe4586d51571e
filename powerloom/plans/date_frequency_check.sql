-- Distinct monthly dates per shared year against the annual survey's dates.
WITH m AS (SELECT CAST(year(report_date) AS INT) AS report_year, count(DISTINCT report_date) AS n_dates_monthly
           FROM generator_output GROUP BY 1),
a AS (SELECT report_year, count(DISTINCT report_year) AS n_dates_annual FROM generator_reports GROUP BY 1)
SELECT report_year, n_dates_monthly, n_dates_annual, n_dates_monthly / n_dates_annual AS ratio,
       n_dates_monthly / n_dates_annual = 12 AS ok
FROM m JOIN a USING (report_year)
