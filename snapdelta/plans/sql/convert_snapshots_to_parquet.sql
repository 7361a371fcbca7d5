-- Rows with a real calendar date, the date as an integer.
SELECT TRY_CAST(anomesdia AS INTEGER) AS anomesdia, num_cpfcnpj, num_cpfcnpj14, filial,
       des_nome_cliente_razao_social, des_cpfcnpj_status, des_cpfcnpj14_status
FROM registry_snapshots
WHERE regexp_full_match(anomesdia, '[0-9]{8}')
  AND strftime(try_strptime(anomesdia, '%Y%m%d'), '%Y%m%d') = anomesdia
