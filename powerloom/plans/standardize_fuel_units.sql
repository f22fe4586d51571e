-- Delivered quantities in tons, mcf or gallons, with heat and price per standard unit.
WITH u AS (
  SELECT *, CASE lower(trim(fuel_units)) WHEN 'tons' THEN 1.0 WHEN 'ton' THEN 1.0 WHEN 'mcf' THEN 1.0
                 WHEN 'barrels' THEN 42.0 WHEN 'bar' THEN 42.0 END AS factor,
            CASE lower(trim(fuel_units)) WHEN 'tons' THEN 'tons' WHEN 'ton' THEN 'tons' WHEN 'mcf' THEN 'mcf'
                 WHEN 'barrels' THEN 'gallons' WHEN 'bar' THEN 'gallons' END AS fuel_unit_std
  FROM fuel_deliveries)
SELECT plant_id_eia, report_date, energy_source_code, fuel_unit_std,
       fuel_received_units * factor AS fuel_quantity,
       fuel_mmbtu_per_unit / factor AS fuel_mmbtu_per_unit_std,
       fuel_cost_per_mmbtu * (fuel_mmbtu_per_unit / factor) AS fuel_cost_per_unit
FROM u
