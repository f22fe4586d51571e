-- Delivered fuel per plant, month and fuel with quantity-weighted quality and heat-weighted price.
SELECT plant_id_eia, report_date, upper(trim(energy_source_code)) AS energy_source_code,
       count(*) AS n_deliveries,
       sum(fuel_received_units) AS fuel_received_units,
       sum(fuel_mmbtu_per_unit * fuel_received_units)
         / nullif(sum(CASE WHEN fuel_mmbtu_per_unit IS NOT NULL THEN fuel_received_units END), 0) AS fuel_mmbtu_per_unit,
       sum(sulfur_content_pct * fuel_received_units)
         / nullif(sum(CASE WHEN sulfur_content_pct IS NOT NULL THEN fuel_received_units END), 0) AS sulfur_content_pct,
       sum(ash_content_pct * fuel_received_units)
         / nullif(sum(CASE WHEN ash_content_pct IS NOT NULL THEN fuel_received_units END), 0) AS ash_content_pct,
       sum(fuel_cost_per_mmbtu * fuel_received_units * fuel_mmbtu_per_unit)
         / nullif(sum(CASE WHEN fuel_cost_per_mmbtu IS NOT NULL THEN fuel_received_units * fuel_mmbtu_per_unit END), 0)
         AS fuel_cost_per_mmbtu
FROM fuel_deliveries
GROUP BY 1, 2, 3
