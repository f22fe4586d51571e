-- Monthly delivered price per plant and fuel, gaps filled by a triangular 12-month rolling mean.
WITH m AS (
  SELECT plant_id_eia, nullif(upper(trim(energy_source_code)), '') AS energy_source_code,
         date_trunc('month', report_date)::DATE AS report_date, avg(fuel_cost_per_mmbtu) AS price
  FROM fuel_deliveries GROUP BY 1, 2, 3),
sp AS (SELECT plant_id_eia, energy_source_code, min(report_date) AS d0, max(report_date) AS d1 FROM m GROUP BY 1, 2),
g AS (
  SELECT plant_id_eia, energy_source_code, CAST(unnest(generate_series(d0, d1, INTERVAL 1 MONTH)) AS DATE) AS report_date
  FROM sp),
s AS (SELECT g.*, m.price FROM g LEFT JOIN m USING (plant_id_eia, energy_source_code, report_date)),
w AS (
  SELECT *,
    coalesce(lag(price, 6) OVER o * 1, 0) + coalesce(lag(price, 5) OVER o * 3, 0) + coalesce(lag(price, 4) OVER o * 5, 0)
    + coalesce(lag(price, 3) OVER o * 7, 0) + coalesce(lag(price, 2) OVER o * 9, 0) + coalesce(lag(price, 1) OVER o * 11, 0)
    + coalesce(price * 11, 0) + coalesce(lead(price, 1) OVER o * 9, 0) + coalesce(lead(price, 2) OVER o * 7, 0)
    + coalesce(lead(price, 3) OVER o * 5, 0) + coalesce(lead(price, 4) OVER o * 3, 0) + coalesce(lead(price, 5) OVER o * 1, 0)
      AS num,
    (CASE WHEN lag(price, 6) OVER o IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN lag(price, 5) OVER o IS NOT NULL THEN 3 ELSE 0 END)
    + (CASE WHEN lag(price, 4) OVER o IS NOT NULL THEN 5 ELSE 0 END) + (CASE WHEN lag(price, 3) OVER o IS NOT NULL THEN 7 ELSE 0 END)
    + (CASE WHEN lag(price, 2) OVER o IS NOT NULL THEN 9 ELSE 0 END) + (CASE WHEN lag(price, 1) OVER o IS NOT NULL THEN 11 ELSE 0 END)
    + (CASE WHEN price IS NOT NULL THEN 11 ELSE 0 END) + (CASE WHEN lead(price, 1) OVER o IS NOT NULL THEN 9 ELSE 0 END)
    + (CASE WHEN lead(price, 2) OVER o IS NOT NULL THEN 7 ELSE 0 END) + (CASE WHEN lead(price, 3) OVER o IS NOT NULL THEN 5 ELSE 0 END)
    + (CASE WHEN lead(price, 4) OVER o IS NOT NULL THEN 3 ELSE 0 END) + (CASE WHEN lead(price, 5) OVER o IS NOT NULL THEN 1 ELSE 0 END)
      AS den,
    (CASE WHEN lag(price, 6) OVER o IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN lag(price, 5) OVER o IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN lag(price, 4) OVER o IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN lag(price, 3) OVER o IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN lag(price, 2) OVER o IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN lag(price, 1) OVER o IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN lead(price, 1) OVER o IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN lead(price, 2) OVER o IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN lead(price, 3) OVER o IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN lead(price, 4) OVER o IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN lead(price, 5) OVER o IS NOT NULL THEN 1 ELSE 0 END)
      AS cnt
  FROM s WINDOW o AS (PARTITION BY plant_id_eia, energy_source_code ORDER BY report_date))
SELECT plant_id_eia, energy_source_code, report_date,
       coalesce(price, CASE WHEN cnt >= 6 THEN num / den END) AS fuel_cost_per_mmbtu,
       (price IS NULL AND cnt >= 6) AS filled
FROM w
