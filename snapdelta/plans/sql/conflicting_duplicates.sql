-- (date, establishment) groups holding two or more distinct rows.
SELECT anomesdia, num_cpfcnpj14, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants FROM (
  SELECT anomesdia, num_cpfcnpj, num_cpfcnpj14, filial, des_nome_cliente_razao_social,
         des_cpfcnpj_status, des_cpfcnpj14_status, count(*) AS n
  FROM registry_snapshots WHERE anomesdia IS NOT NULL AND num_cpfcnpj14 IS NOT NULL
  GROUP BY ALL
) GROUP BY anomesdia, num_cpfcnpj14 HAVING count(*) >= 2
