-- One row per establishment key of the newest valid snapshot, the smallest
-- by the remaining columns in table order, NULLs last.
SELECT anomesdia, num_cpfcnpj, num_cpfcnpj14, filial, des_nome_cliente_razao_social, des_cpfcnpj_status, des_cpfcnpj14_status
FROM (
  SELECT *, row_number() OVER (PARTITION BY num_cpfcnpj14 ORDER BY
      num_cpfcnpj ASC NULLS LAST, filial ASC NULLS LAST, des_nome_cliente_razao_social ASC NULLS LAST,
      des_cpfcnpj_status ASC NULLS LAST, des_cpfcnpj14_status ASC NULLS LAST) AS rn
  FROM registry_snapshots
  WHERE anomesdia = (SELECT max(anomesdia) FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
) WHERE rn = 1
