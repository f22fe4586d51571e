-- Plant-level monthly generation and fuel by prime mover and fuel allocated to candidate generators.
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
cr AS (
  SELECT gf.*, cand.generator_id, cand.capacity_mw
  FROM gf JOIN cand ON gf.plant_id_eia = cand.plant_id_eia AND year(gf.report_date) = cand.report_year
                   AND gf.prime_mover_code = cand.prime_mover_code AND gf.energy_source_code = cand.energy_source_code),
nd AS (
  SELECT DISTINCT plant_id_eia, trim(generator_id) AS generator_id, report_date, net_generation_mwh, data_maturity
  FROM generator_output),
nr AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id_eia, generator_id, report_date ORDER BY
            CASE data_maturity WHEN 'final' THEN 0 WHEN 'provisional' THEN 1 ELSE 2 END,
            net_generation_mwh IS NULL, net_generation_mwh) AS rk2
  FROM nd),
net AS (
  SELECT plant_id_eia, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id, report_date, net_generation_mwh
  FROM nr WHERE rk2 = 1),
ny AS (SELECT *, year(report_date) AS yr FROM net),
nst AS (
  SELECT plant_id_eia, generator_id, yr,
         count(*) FILTER (WHERE net_generation_mwh IS NOT NULL AND net_generation_mwh != 0) AS nz,
         max(CASE WHEN net_generation_mwh IS NOT NULL AND net_generation_mwh != 0 THEN month(report_date) END) AS mon,
         sum(net_generation_mwh) AS tot
  FROM ny GROUP BY 1, 2, 3),
nyearly AS (SELECT * FROM nst WHERE nz = 1 AND mon IN (1, 12)),
net_s AS (
  SELECT ny.plant_id_eia, ny.generator_id, ny.report_date, ny.net_generation_mwh FROM ny
  WHERE NOT EXISTS (SELECT 1 FROM nyearly q WHERE q.plant_id_eia = ny.plant_id_eia AND q.generator_id = ny.generator_id
                    AND q.yr = ny.yr)
  UNION ALL
  SELECT plant_id_eia, generator_id, make_date(CAST(yr AS INT), CAST(mm.m AS INT), 1), tot / 12
  FROM nyearly, (SELECT unnest(range(1, 13)) AS m) mm),
bfd AS (
  SELECT plant_id_eia, trim(boiler_id) AS boiler_id, report_date,
         nullif(upper(trim(energy_source_code)), '') AS energy_source_code,
         nullif(upper(trim(prime_mover_code)), '') AS prime_mover_code,
         fuel_consumed_units AS u, fuel_mmbtu_per_unit AS h
  FROM (SELECT DISTINCT * FROM boiler_fuel)),
bfj AS (
  SELECT plant_id_eia, boiler_id, report_date, energy_source_code, prime_mover_code, sum(u) AS fuel_consumed_units,
         sum(u * h) AS fuel_consumed_mmbtu
  FROM bfd GROUP BY 1, 2, 3, 4, 5),
by_ AS (SELECT *, year(report_date) AS yr FROM bfj),
bst AS (
  SELECT plant_id_eia, boiler_id, energy_source_code, prime_mover_code, yr,
         count(*) FILTER (WHERE fuel_consumed_units IS NOT NULL AND fuel_consumed_units != 0) AS nz,
         max(CASE WHEN fuel_consumed_units IS NOT NULL AND fuel_consumed_units != 0 THEN month(report_date) END) AS mon,
         sum(fuel_consumed_mmbtu) AS tm
  FROM by_ GROUP BY 1, 2, 3, 4, 5),
byearly AS (SELECT * FROM bst WHERE nz = 1 AND mon IN (1, 12)),
bf_s AS (
  SELECT b.plant_id_eia, b.boiler_id, b.report_date, b.energy_source_code, b.prime_mover_code, b.fuel_consumed_mmbtu
  FROM by_ b WHERE NOT EXISTS (SELECT 1 FROM byearly q WHERE q.plant_id_eia = b.plant_id_eia AND q.boiler_id = b.boiler_id
       AND q.energy_source_code IS NOT DISTINCT FROM b.energy_source_code
       AND q.prime_mover_code IS NOT DISTINCT FROM b.prime_mover_code AND q.yr = b.yr)
  UNION ALL
  SELECT plant_id_eia, boiler_id, make_date(CAST(yr AS INT), CAST(mm.m AS INT), 1), energy_source_code,
         prime_mover_code, tm / 12
  FROM byearly, (SELECT unnest(range(1, 13)) AS m) mm),
lk AS (SELECT DISTINCT plant_id_eia, trim(boiler_id) AS boiler_id, CASE WHEN regexp_full_match(trim(generator_id), '0+\d+') THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END AS generator_id, report_year
       FROM boiler_generator_links),
bj AS (
  SELECT b.plant_id_eia, l.generator_id, b.report_date, b.energy_source_code, b.prime_mover_code, b.boiler_id,
         b.fuel_consumed_mmbtu, coalesce(g.capacity_mw, 0) AS cap
  FROM bf_s b JOIN lk l ON b.plant_id_eia = l.plant_id_eia AND b.boiler_id = l.boiler_id
                       AND year(b.report_date) = l.report_year
  LEFT JOIN gens g ON l.plant_id_eia = g.plant_id_eia AND l.generator_id = g.generator_id
                  AND l.report_year = g.report_year),
bsh AS (
  SELECT *, CASE WHEN sum(cap) OVER w > 0 THEN cap / sum(cap) OVER w ELSE 1.0 / count(*) OVER w END AS share
  FROM bj WINDOW w AS (PARTITION BY plant_id_eia, boiler_id, report_date, energy_source_code, prime_mover_code)),
gen_fuel AS (
  SELECT plant_id_eia, generator_id, report_date, energy_source_code, prime_mover_code,
         sum(share * fuel_consumed_mmbtu) AS bf_fuel
  FROM bsh GROUP BY 1, 2, 3, 4, 5),
x AS (
  SELECT cr.plant_id_eia, cr.generator_id, cr.report_date, cr.prime_mover_code, cr.energy_source_code,
         cr.net_generation_mwh AS tot_g, cr.fuel_consumed_mmbtu AS tot_f, coalesce(cr.capacity_mw, 0) AS cap,
         n.net_generation_mwh AS rep_g, f.bf_fuel AS rep_f
  FROM cr LEFT JOIN net_s n ON cr.plant_id_eia = n.plant_id_eia AND cr.generator_id = n.generator_id
                           AND cr.report_date = n.report_date
  LEFT JOIN gen_fuel f ON cr.plant_id_eia = f.plant_id_eia AND cr.generator_id = f.generator_id
                      AND cr.report_date = f.report_date AND cr.energy_source_code = f.energy_source_code
                      AND cr.prime_mover_code = f.prime_mover_code),
w AS (
  SELECT *,
         count(*) OVER k AS n, count(rep_g) OVER k AS ng, sum(rep_g) OVER k AS sg, max(rep_g) OVER k AS mg,
         count(rep_f) OVER k AS nf, sum(rep_f) OVER k AS sf,
         sum(cap) OVER k AS cap_all,
         sum(CASE WHEN rep_g IS NULL THEN cap ELSE 0 END) OVER k AS cap_ug,
         sum(CASE WHEN rep_f IS NULL THEN cap ELSE 0 END) OVER k AS cap_uf
  FROM x WINDOW k AS (PARTITION BY plant_id_eia, report_date, prime_mover_code, energy_source_code))
SELECT plant_id_eia, generator_id, report_date, prime_mover_code, energy_source_code,
       CASE WHEN (ng = n OR mg > tot_g) AND sg != 0 THEN tot_g * coalesce(rep_g, 0) / sg
            WHEN ng > 0 AND ng < n THEN CASE WHEN rep_g IS NOT NULL THEN rep_g
                                  ELSE (tot_g - sg) * CASE WHEN cap_ug > 0 THEN cap / cap_ug ELSE 1.0 / (n - ng) END END
            ELSE tot_g * CASE WHEN cap_all > 0 THEN cap / cap_all ELSE 1.0 / n END END AS net_generation_mwh,
       CASE WHEN (nf = n OR sf > tot_f) AND sf != 0 THEN tot_f * coalesce(rep_f, 0) / sf
            WHEN nf > 0 AND nf < n THEN CASE WHEN rep_f IS NOT NULL THEN rep_f
                                  ELSE (tot_f - sf) * CASE WHEN cap_uf > 0 THEN cap / cap_uf ELSE 1.0 / (n - nf) END END
            ELSE tot_f * CASE WHEN cap_all > 0 THEN cap / cap_all ELSE 1.0 / n END END AS fuel_consumed_mmbtu
FROM w
