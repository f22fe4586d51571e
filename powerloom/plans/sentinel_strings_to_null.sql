-- Placeholder strings (blank or dots only) to null, tagged by source table.
SELECT 'plant_reports' AS source, plant_id_eia, report_year,
       CASE WHEN regexp_full_match(zip_code, '\s*(\.+)?\s*') THEN NULL ELSE zip_code END AS zip_code,
       CASE WHEN regexp_full_match(county, '\s*(\.+)?\s*') THEN NULL ELSE county END AS county,
       CASE WHEN regexp_full_match(ferc_cogen_status, '\s*(\.+)?\s*') THEN NULL ELSE ferc_cogen_status END
         AS ferc_cogen_status,
       CAST(NULL AS VARCHAR) AS nuclear_unit_id
FROM (SELECT DISTINCT * FROM plant_reports)
UNION ALL
SELECT 'generation_fuel_wide', plant_id_eia, report_year, NULL, NULL, NULL,
       CASE WHEN regexp_full_match(nuclear_unit_id, '\s*(\.+)?\s*') THEN NULL ELSE nuclear_unit_id END
FROM generation_fuel_wide
