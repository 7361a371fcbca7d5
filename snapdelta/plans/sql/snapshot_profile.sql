-- Rows, distinct keys and dirt counts per stored (non-NULL) date.
WITH d AS (
  SELECT anomesdia, num_cpfcnpj, num_cpfcnpj14, filial, des_nome_cliente_razao_social,
         des_cpfcnpj_status, des_cpfcnpj14_status, count(*) AS n
  FROM registry_snapshots WHERE anomesdia IS NOT NULL GROUP BY ALL
)
SELECT anomesdia,
       CAST(sum(n) AS BIGINT) AS rows,
       count(DISTINCT num_cpfcnpj) AS companies,
       count(DISTINCT num_cpfcnpj14) AS establishments,
       CAST(coalesce(sum(n) FILTER (WHERE num_cpfcnpj14 IS NULL), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(n) FILTER (WHERE des_nome_cliente_razao_social IS NULL), 0) AS BIGINT) AS null_name_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       count(DISTINCT num_cpfcnpj) FILTER (WHERE filial = '0001') AS head_offices
FROM d GROUP BY anomesdia
