-- Registry rows failing a check, with the first failed check as reason.
SELECT * FROM (
  SELECT *, CASE
    WHEN anomesdia IS NULL OR NOT regexp_full_match(anomesdia, '[0-9]{8}')
         OR try_strptime(anomesdia, '%Y%m%d') IS NULL
         OR strftime(try_strptime(anomesdia, '%Y%m%d'), '%Y%m%d') <> anomesdia THEN 'bad_date'
    WHEN num_cpfcnpj IS NULL OR num_cpfcnpj14 IS NULL THEN 'null_key'
    WHEN NOT regexp_full_match(num_cpfcnpj, '[0-9]{9}') THEN 'bad_root'
    WHEN NOT regexp_full_match(num_cpfcnpj14, '[0-9]{14}') THEN 'bad_branch'
    WHEN filial IS NULL OR filial <> substr(num_cpfcnpj14, 9, 4) THEN 'bad_filial'
    WHEN substr(num_cpfcnpj14, 1, 8) <> substr(num_cpfcnpj, 2, 8) THEN 'root_mismatch'
  END AS reason
  FROM registry_snapshots
) WHERE reason IS NOT NULL
