-- Cleaned steam-plant lines: totals dropped, names normalized, types categorized, units repaired.
WITH s AS (
  SELECT * FROM ferc_steam_plants
  WHERE NOT (starts_with(lower(trim(plant_name_ferc1)), 'total') AND capacity_mw IS NULL
             AND net_generation_mwh IS NULL AND capex_total IS NULL)),
c AS (
  SELECT record_id, report_year, utility_id_ferc1, trim(regexp_replace(regexp_replace(lower(regexp_replace(strip_accents(regexp_replace(coalesce(plant_name_ferc1, ''), '\p{Zs}', ' ', 'g')), '[^\x00-\x7F]', '', 'g')), '[$?={}\x00\x02]', '', 'g'), '\s+', ' ', 'g')) AS plant_name,
         CASE WHEN contains(lower(plant_type), 'turb') OR regexp_matches(lower(plant_type), '\bct\b')
                   OR contains(lower(plant_type), 'peaking') THEN 'combustion_turbine'
              WHEN starts_with(lower(plant_type), 'comb') OR trim(lower(plant_type)) = 'cc' THEN 'combined_cycle'
              WHEN contains(lower(plant_type), 'nuclear') THEN 'nuclear'
              WHEN contains(lower(plant_type), 'steam') THEN 'steam' END AS plant_type_category,
         CASE WHEN CAST(nullif(regexp_extract(construction_year, '(\d{4})', 1), '') AS INT) BETWEEN 1850 AND 2050
              THEN CAST(nullif(regexp_extract(construction_year, '(\d{4})', 1), '') AS INT) END AS construction_year,
         CASE WHEN capacity_mw > 4000 THEN capacity_mw / 1000 ELSE capacity_mw END AS capacity_mw,
         net_generation_mwh, capex_total, opex_production_total
  FROM s),
clean AS (
  SELECT record_id, report_year, utility_id_ferc1, plant_name, plant_type_category, construction_year, capacity_mw,
         CASE WHEN net_generation_mwh > 8784 * capacity_mw THEN net_generation_mwh / 1000 ELSE net_generation_mwh END
           AS net_generation_mwh, capex_total, opex_production_total
  FROM c)
SELECT * FROM clean
