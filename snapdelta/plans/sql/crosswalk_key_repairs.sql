-- Crosswalk keys of one to eight digits matching no head office of the
-- newest date as stored, but matching one when padded to nine digits.
WITH companies AS (
  SELECT DISTINCT num_cpfcnpj FROM registry_snapshots
  WHERE filial = '0001' AND num_cpfcnpj IS NOT NULL
    AND anomesdia = (SELECT max(anomesdia) FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
)
SELECT num_cpfcnpj, lpad(num_cpfcnpj, 9, '0') AS repaired_key, count(*) AS crosswalk_rows
FROM root_crosswalk
WHERE regexp_full_match(num_cpfcnpj, '[0-9]{1,8}')
  AND num_cpfcnpj NOT IN (SELECT num_cpfcnpj FROM companies)
  AND lpad(num_cpfcnpj, 9, '0') IN (SELECT num_cpfcnpj FROM companies)
GROUP BY num_cpfcnpj
