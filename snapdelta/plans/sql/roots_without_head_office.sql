-- Companies of the newest date without any head-office row.
SELECT num_cpfcnpj, count(DISTINCT num_cpfcnpj14) AS branches
FROM registry_snapshots
WHERE num_cpfcnpj IS NOT NULL
  AND anomesdia = (SELECT max(anomesdia) FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
GROUP BY num_cpfcnpj
HAVING count(*) FILTER (WHERE filial = '0001') = 0
