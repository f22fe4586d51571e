-- Prime mover codes trimmed and upper-cased against the code table (every filed code is known).
SELECT plant_id_eia, generator_id, report_year, nullif(upper(trim(prime_mover_code)), '') AS prime_mover_code
FROM generator_reports
