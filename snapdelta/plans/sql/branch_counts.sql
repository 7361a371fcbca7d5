-- Distinct establishments and open establishments per company, newest date.
SELECT num_cpfcnpj, count(DISTINCT num_cpfcnpj14) AS branches,
       count(DISTINCT CASE WHEN des_cpfcnpj14_status = 'ABERTA' THEN num_cpfcnpj14 END) AS open_branches
FROM registry_snapshots
WHERE anomesdia = (SELECT max(anomesdia) FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
GROUP BY num_cpfcnpj
