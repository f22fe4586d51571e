-- Withheld prices filled from the heat-weighted mean of the same month, state and fuel.
-- The plant state is the harvested state: a value holding over 70% of the plant's distinct reports.
WITH r AS (SELECT DISTINCT * FROM plant_reports),
s AS (
  SELECT plant_id_eia, nullif(upper(trim(state)), '') AS state, count(*) AS n
  FROM r WHERE nullif(upper(trim(state)), '') IS NOT NULL GROUP BY 1, 2),
st AS (
  SELECT plant_id_eia, max(CASE WHEN n > 0.7 * tot THEN state END) AS state
  FROM (SELECT *, sum(n) OVER (PARTITION BY plant_id_eia) AS tot FROM s) GROUP BY 1),
d AS (
  SELECT f.plant_id_eia, f.report_date, st.state, upper(trim(f.energy_source_code)) AS energy_source_code,
         f.fuel_received_units * f.fuel_mmbtu_per_unit AS heat, f.fuel_cost_per_mmbtu
  FROM fuel_deliveries f LEFT JOIN st USING (plant_id_eia)),
c AS (
  SELECT report_date, state, energy_source_code,
         sum(fuel_cost_per_mmbtu * heat) / nullif(sum(heat), 0) AS fill_price
  FROM d WHERE fuel_cost_per_mmbtu IS NOT NULL GROUP BY 1, 2, 3)
SELECT d.plant_id_eia, d.report_date, d.state, d.energy_source_code,
       coalesce(d.fuel_cost_per_mmbtu, c.fill_price) AS fuel_cost_per_mmbtu,
       (d.fuel_cost_per_mmbtu IS NULL AND c.fill_price IS NOT NULL) AS price_filled
FROM d LEFT JOIN c ON d.report_date = c.report_date AND d.state IS NOT DISTINCT FROM c.state
                  AND d.energy_source_code IS NOT DISTINCT FROM c.energy_source_code
