-- Null counts per column of the wide generation-fuel filing, and rows more than 90% null.
WITH c AS (
  SELECT 'plant_id_eia' AS column_name, count(*) FILTER (WHERE "plant_id_eia" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'report_year' AS column_name, count(*) FILTER (WHERE "report_year" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'plant_name' AS column_name, count(*) FILTER (WHERE "plant_name" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'state' AS column_name, count(*) FILTER (WHERE "state" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'prime_mover_code' AS column_name, count(*) FILTER (WHERE "prime_mover_code" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'energy_source_code' AS column_name, count(*) FILTER (WHERE "energy_source_code" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'nuclear_unit_id' AS column_name, count(*) FILTER (WHERE "nuclear_unit_id" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_january' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_january" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_february' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_february" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_march' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_march" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_april' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_april" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_may' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_may" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_june' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_june" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_july' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_july" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_august' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_august" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_september' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_september" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_october' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_october" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_november' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_november" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_units_december' AS column_name, count(*) FILTER (WHERE "fuel_consumed_units_december" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_january' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_january" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_february' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_february" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_march' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_march" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_april' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_april" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_may' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_may" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_june' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_june" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_july' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_july" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_august' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_august" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_september' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_september" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_october' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_october" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_november' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_november" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_december' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_december" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_january' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_january" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_february' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_february" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_march' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_march" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_april' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_april" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_may' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_may" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_june' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_june" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_july' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_july" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_august' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_august" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_september' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_september" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_october' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_october" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_november' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_november" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_for_electricity_mmbtu_december' AS column_name, count(*) FILTER (WHERE "fuel_consumed_for_electricity_mmbtu_december" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_january' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_january" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_february' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_february" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_march' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_march" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_april' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_april" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_may' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_may" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_june' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_june" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_july' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_july" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_august' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_august" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_september' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_september" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_october' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_october" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_november' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_november" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_december' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_december" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'net_generation_mwh_year_to_date' AS column_name, count(*) FILTER (WHERE "net_generation_mwh_year_to_date" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT 'fuel_consumed_mmbtu_year_to_date' AS column_name, count(*) FILTER (WHERE "fuel_consumed_mmbtu_year_to_date" IS NULL) AS n_null, count(*) AS n FROM generation_fuel_wide
  UNION ALL
  SELECT '_rows_', count(*) FILTER (WHERE CAST("plant_id_eia" IS NULL AS INT) + CAST("report_year" IS NULL AS INT) + CAST("plant_name" IS NULL AS INT) + CAST("state" IS NULL AS INT) + CAST("prime_mover_code" IS NULL AS INT) + CAST("energy_source_code" IS NULL AS INT) + CAST("nuclear_unit_id" IS NULL AS INT) + CAST("fuel_consumed_units_january" IS NULL AS INT) + CAST("fuel_consumed_units_february" IS NULL AS INT) + CAST("fuel_consumed_units_march" IS NULL AS INT) + CAST("fuel_consumed_units_april" IS NULL AS INT) + CAST("fuel_consumed_units_may" IS NULL AS INT) + CAST("fuel_consumed_units_june" IS NULL AS INT) + CAST("fuel_consumed_units_july" IS NULL AS INT) + CAST("fuel_consumed_units_august" IS NULL AS INT) + CAST("fuel_consumed_units_september" IS NULL AS INT) + CAST("fuel_consumed_units_october" IS NULL AS INT) + CAST("fuel_consumed_units_november" IS NULL AS INT) + CAST("fuel_consumed_units_december" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_january" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_february" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_march" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_april" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_may" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_june" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_july" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_august" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_september" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_october" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_november" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_december" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_january" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_february" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_march" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_april" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_may" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_june" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_july" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_august" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_september" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_october" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_november" IS NULL AS INT) + CAST("fuel_consumed_for_electricity_mmbtu_december" IS NULL AS INT) + CAST("net_generation_mwh_january" IS NULL AS INT) + CAST("net_generation_mwh_february" IS NULL AS INT) + CAST("net_generation_mwh_march" IS NULL AS INT) + CAST("net_generation_mwh_april" IS NULL AS INT) + CAST("net_generation_mwh_may" IS NULL AS INT) + CAST("net_generation_mwh_june" IS NULL AS INT) + CAST("net_generation_mwh_july" IS NULL AS INT) + CAST("net_generation_mwh_august" IS NULL AS INT) + CAST("net_generation_mwh_september" IS NULL AS INT) + CAST("net_generation_mwh_october" IS NULL AS INT) + CAST("net_generation_mwh_november" IS NULL AS INT) + CAST("net_generation_mwh_december" IS NULL AS INT) + CAST("net_generation_mwh_year_to_date" IS NULL AS INT) + CAST("fuel_consumed_mmbtu_year_to_date" IS NULL AS INT) > 51.300000000000004), count(*) FROM generation_fuel_wide)
SELECT column_name, n_null, CASE WHEN column_name = '_rows_' THEN n_null > 0 ELSE n_null = n AND n > 0 END AS all_null
FROM c
