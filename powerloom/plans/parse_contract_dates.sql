-- Contract expiration dates from MMYY text and whether they precede the delivery.
WITH d AS (
  SELECT plant_id_eia, report_date, trim(contract_expiration_mmyy) AS contract_expiration_mmyy,
         CASE WHEN regexp_matches(trim(contract_expiration_mmyy), '^(0[1-9]|1[0-2])[0-9]{2}$')
              THEN make_date(2000 + CAST(substr(trim(contract_expiration_mmyy), 3, 2) AS INT),
                             CAST(substr(trim(contract_expiration_mmyy), 1, 2) AS INT), 1) END AS contract_expiration_date
  FROM fuel_deliveries)
SELECT *, CASE WHEN contract_expiration_date IS NOT NULL THEN contract_expiration_date < report_date END
          AS expires_before_delivery
FROM d
