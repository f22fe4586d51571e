-- Distinct cleaned generators and filed rows per plant and year.
SELECT plant_id_eia, report_year,
       count(DISTINCT CASE WHEN regexp_full_match(trim(generator_id), '0+\d+')
                           THEN regexp_replace(trim(generator_id), '^0+', '') ELSE trim(generator_id) END)
         AS n_generators,
       count(*) AS n_rows
FROM generator_reports GROUP BY 1, 2
