-- Crosswalk company keys matching no head office of the newest date.
SELECT num_cpfcnpj, count(*) AS crosswalk_rows FROM root_crosswalk x
WHERE num_cpfcnpj IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM registry_snapshots r
  WHERE r.num_cpfcnpj = x.num_cpfcnpj AND r.filial = '0001'
    AND r.anomesdia = (SELECT max(anomesdia) FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}')))
GROUP BY num_cpfcnpj
