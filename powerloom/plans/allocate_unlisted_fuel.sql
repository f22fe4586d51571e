-- Totals filed under codes that no active generator lists, spread by capacity over the best group of the plant's generators.
WITH d AS (SELECT DISTINCT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, fuel_consumed_units_january, fuel_consumed_units_february, fuel_consumed_units_march, fuel_consumed_units_april, fuel_consumed_units_may, fuel_consumed_units_june, fuel_consumed_units_july, fuel_consumed_units_august, fuel_consumed_units_september, fuel_consumed_units_october, fuel_consumed_units_november, fuel_consumed_units_december, fuel_consumed_mmbtu_january, fuel_consumed_mmbtu_february, fuel_consumed_mmbtu_march, fuel_consumed_mmbtu_april, fuel_consumed_mmbtu_may, fuel_consumed_mmbtu_june, fuel_consumed_mmbtu_july, fuel_consumed_mmbtu_august, fuel_consumed_mmbtu_september, fuel_consumed_mmbtu_october, fuel_consumed_mmbtu_november, fuel_consumed_mmbtu_december, fuel_consumed_for_electricity_mmbtu_january, fuel_consumed_for_electricity_mmbtu_february, fuel_consumed_for_electricity_mmbtu_march, fuel_consumed_for_electricity_mmbtu_april, fuel_consumed_for_electricity_mmbtu_may, fuel_consumed_for_electricity_mmbtu_june, fuel_consumed_for_electricity_mmbtu_july, fuel_consumed_for_electricity_mmbtu_august, fuel_consumed_for_electricity_mmbtu_september, fuel_consumed_for_electricity_mmbtu_october, fuel_consumed_for_electricity_mmbtu_november, fuel_consumed_for_electricity_mmbtu_december, net_generation_mwh_january, net_generation_mwh_february, net_generation_mwh_march, net_generation_mwh_april, net_generation_mwh_may, net_generation_mwh_june, net_generation_mwh_july, net_generation_mwh_august, net_generation_mwh_september, net_generation_mwh_october, net_generation_mwh_november, net_generation_mwh_december FROM generation_fuel_wide),
m AS (
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 1 AS month, fuel_consumed_units_january AS fuel_consumed_units, fuel_consumed_mmbtu_january AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_january AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_january AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 2 AS month, fuel_consumed_units_february AS fuel_consumed_units, fuel_consumed_mmbtu_february AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_february AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_february AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 3 AS month, fuel_consumed_units_march AS fuel_consumed_units, fuel_consumed_mmbtu_march AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_march AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_march AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 4 AS month, fuel_consumed_units_april AS fuel_consumed_units, fuel_consumed_mmbtu_april AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_april AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_april AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 5 AS month, fuel_consumed_units_may AS fuel_consumed_units, fuel_consumed_mmbtu_may AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_may AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_may AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 6 AS month, fuel_consumed_units_june AS fuel_consumed_units, fuel_consumed_mmbtu_june AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_june AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_june AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 7 AS month, fuel_consumed_units_july AS fuel_consumed_units, fuel_consumed_mmbtu_july AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_july AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_july AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 8 AS month, fuel_consumed_units_august AS fuel_consumed_units, fuel_consumed_mmbtu_august AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_august AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_august AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 9 AS month, fuel_consumed_units_september AS fuel_consumed_units, fuel_consumed_mmbtu_september AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_september AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_september AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 10 AS month, fuel_consumed_units_october AS fuel_consumed_units, fuel_consumed_mmbtu_october AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_october AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_october AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 11 AS month, fuel_consumed_units_november AS fuel_consumed_units, fuel_consumed_mmbtu_november AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_november AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_november AS net_generation_mwh FROM d
  UNION ALL
  SELECT plant_id_eia, report_year, prime_mover_code, energy_source_code, nuclear_unit_id, 12 AS month, fuel_consumed_units_december AS fuel_consumed_units, fuel_consumed_mmbtu_december AS fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu_december AS fuel_consumed_for_electricity_mmbtu, net_generation_mwh_december AS net_generation_mwh FROM d),
c AS (
  SELECT plant_id_eia, make_date(report_year, month, 1) AS report_date,
         nullif(upper(trim(prime_mover_code)), '') AS prime_mover_code,
         nullif(upper(trim(energy_source_code)), '') AS energy_source_code,
         CASE WHEN regexp_full_match(trim(nuclear_unit_id), '\s*(\.+)?\s*') THEN NULL ELSE trim(nuclear_unit_id) END
           AS nuclear_unit_id,
         fuel_consumed_units, fuel_consumed_mmbtu, fuel_consumed_for_electricity_mmbtu, net_generation_mwh
  FROM m WHERE fuel_consumed_units IS NOT NULL OR fuel_consumed_mmbtu IS NOT NULL OR fuel_consumed_for_electricity_mmbtu IS NOT NULL OR net_generation_mwh IS NOT NULL),
s AS (
  SELECT plant_id_eia, report_date, prime_mover_code, energy_source_code, nuclear_unit_id,
       sum(fuel_consumed_units) AS fuel_consumed_units,
       sum(fuel_consumed_mmbtu) AS fuel_consumed_mmbtu,
       sum(fuel_consumed_for_electricity_mmbtu) AS fuel_consumed_for_electricity_mmbtu,
       sum(net_generation_mwh) AS net_generation_mwh
  FROM c GROUP BY 1, 2, 3, 4, 5),
gf AS (SELECT plant_id_eia, report_date, prime_mover_code, energy_source_code,
       sum(fuel_consumed_units) AS fuel_consumed_units,
       sum(fuel_consumed_mmbtu) AS fuel_consumed_mmbtu,
       sum(fuel_consumed_for_electricity_mmbtu) AS fuel_consumed_for_electricity_mmbtu,
       sum(net_generation_mwh) AS net_generation_mwh
FROM s GROUP BY 1, 2, 3, 4),
gc AS (
  SELECT plant_id_eia,
         CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '')
              ELSE trim(generator_id) END AS generator_id,
         report_year, make_date(report_year, 1, 1) AS report_date,
         CASE WHEN (CASE WHEN capacity_mw > 3000 THEN capacity_mw / 1000 ELSE capacity_mw END) < 0 THEN NULL
              WHEN capacity_mw > 3000 THEN capacity_mw / 1000 ELSE capacity_mw END AS capacity_mw,
         nullif(upper(trim(prime_mover_code)), '') AS prime_mover_code,
         nullif(upper(trim(energy_source_code_1)), '') AS energy_source_code_1,
         nullif(upper(trim(operational_status_code)), '') AS operational_status_code,
         CASE nullif(upper(trim(operational_status_code)), '') WHEN 'OP' THEN 'existing' WHEN 'SB' THEN 'existing'
              WHEN 'OS' THEN 'existing' WHEN 'RE' THEN 'retired' WHEN 'P' THEN 'proposed' WHEN 'V' THEN 'proposed'
              END AS operational_status,
         generator_retirement_date, data_maturity, generator_id AS filed_id,
         list_count([CAST(generator_reports.utility_id_eia AS VARCHAR), CAST(generator_reports.summer_capacity_mw AS VARCHAR), CAST(generator_reports.energy_source_code_2 AS VARCHAR), CAST(generator_reports.energy_source_code_3 AS VARCHAR), CAST(generator_reports.energy_source_code_4 AS VARCHAR), CAST(generator_reports.energy_source_code_5 AS VARCHAR), CAST(generator_reports.energy_source_code_6 AS VARCHAR), CAST(generator_reports.generator_operating_date AS VARCHAR), CAST(generator_reports.unit_id_eia AS VARCHAR), CAST(generator_reports.technology_description AS VARCHAR), CAST(generator_reports.associated_combined_heat_power AS VARCHAR), CAST(generator_reports.source_page AS VARCHAR)]) AS n_filed,
         nullif(upper(trim(energy_source_code_2)), '') AS energy_source_code_2,
         nullif(upper(trim(energy_source_code_3)), '') AS energy_source_code_3,
         nullif(upper(trim(energy_source_code_4)), '') AS energy_source_code_4,
         nullif(upper(trim(energy_source_code_5)), '') AS energy_source_code_5,
         nullif(upper(trim(energy_source_code_6)), '') AS energy_source_code_6
  FROM generator_reports),
gr AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id_eia, generator_id, report_year ORDER BY
      (CAST(plant_id_eia IS NOT NULL AS INT) + CAST(generator_id IS NOT NULL AS INT)
       + CAST(report_year IS NOT NULL AS INT) + CAST(report_date IS NOT NULL AS INT)
       + CAST(capacity_mw IS NOT NULL AS INT) + CAST(prime_mover_code IS NOT NULL AS INT)
       + CAST(energy_source_code_1 IS NOT NULL AS INT) + CAST(operational_status_code IS NOT NULL AS INT)
       + CAST(operational_status IS NOT NULL AS INT) + CAST(generator_retirement_date IS NOT NULL AS INT)
       + CAST(data_maturity IS NOT NULL AS INT) + n_filed) DESC,
      capacity_mw DESC NULLS LAST, filed_id) AS rk
  FROM gc),
gens AS (SELECT * FROM gr WHERE rk = 1),
act AS (SELECT * FROM gens WHERE operational_status = 'existing'
        OR (operational_status = 'retired' AND year(generator_retirement_date) >= report_year)),
cand AS (
  SELECT DISTINCT plant_id_eia, generator_id, report_year, prime_mover_code, capacity_mw, esc AS energy_source_code
  FROM (SELECT *, unnest([energy_source_code_1, energy_source_code_2, energy_source_code_3, energy_source_code_4,
                          energy_source_code_5, energy_source_code_6]) AS esc FROM act)
  WHERE esc IS NOT NULL),
t AS (
  SELECT gf.*, year(report_date) AS yr FROM gf
  WHERE NOT EXISTS (SELECT 1 FROM cand WHERE cand.plant_id_eia = gf.plant_id_eia AND cand.report_year = year(gf.report_date)
                    AND cand.prime_mover_code = gf.prime_mover_code AND cand.energy_source_code = gf.energy_source_code)),
j AS (
  SELECT t.*, a.generator_id, coalesce(a.capacity_mw, 0) AS cap,
         CASE WHEN a.generator_id IS NULL THEN 3 WHEN a.energy_source_code_1 = t.energy_source_code THEN 0
              WHEN a.prime_mover_code = t.prime_mover_code THEN 1 ELSE 2 END AS lvl
  FROM t LEFT JOIN act a ON a.plant_id_eia = t.plant_id_eia AND a.report_year = t.yr),
b AS (
  SELECT * FROM j QUALIFY lvl = min(lvl) OVER (PARTITION BY plant_id_eia, report_date, prime_mover_code, energy_source_code)),
w AS (
  SELECT *, sum(cap) OVER k AS caps, count(*) OVER k AS n FROM b
  WINDOW k AS (PARTITION BY plant_id_eia, report_date, prime_mover_code, energy_source_code))
SELECT plant_id_eia, generator_id, report_date, prime_mover_code, energy_source_code,
       ['fuel', 'prime_mover', 'plant', 'none'][lvl + 1] AS match_level,
       net_generation_mwh * CASE WHEN caps > 0 THEN cap / caps ELSE 1.0 / n END AS net_generation_mwh,
       fuel_consumed_mmbtu * CASE WHEN caps > 0 THEN cap / caps ELSE 1.0 / n END AS fuel_consumed_mmbtu
FROM w
