-- Head offices of 20250405, one row per company, smallest by (name, status).
SELECT num_cpfcnpj, des_nome_cliente_razao_social, des_cpfcnpj_status FROM (
  SELECT *, row_number() OVER (PARTITION BY num_cpfcnpj ORDER BY
      des_nome_cliente_razao_social ASC NULLS LAST, des_cpfcnpj_status ASC NULLS LAST) AS rn
  FROM registry_snapshots WHERE anomesdia = '20250405' AND filial = '0001'
) WHERE rn = 1
