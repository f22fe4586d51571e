-- Five-digit zip codes per plant-year, null where the filed value cannot be one.
WITH z AS (
  SELECT DISTINCT plant_id_eia, report_year,
         regexp_replace(regexp_replace(zip_code, '\.\d*', '', 'g'), '\s+', '', 'g') AS z
  FROM plant_reports)
SELECT plant_id_eia, report_year,
       CASE WHEN regexp_matches(z, '[^0-9]') OR z = '' OR length(z) > 5 THEN NULL
            WHEN lpad(z, 5, '0') = '00000' THEN NULL
            ELSE lpad(z, 5, '0') END AS zip_code
FROM z
