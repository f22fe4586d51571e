-- Plant and utility names: control characters to spaces, lower case, single spaces, trimmed.
SELECT plant_id_eia, report_year,
       trim(regexp_replace(lower(regexp_replace(plant_name, '\p{Cc}', ' ', 'g')), '[\s\p{Z}]+', ' ', 'g'))
         AS plant_name,
       trim(regexp_replace(lower(regexp_replace(utility_name, '\p{Cc}', ' ', 'g')), '[\s\p{Z}]+', ' ', 'g'))
         AS utility_name
FROM plant_reports
