-- Validity intervals of each company's name over consecutive valid dates.
WITH dates AS (
  SELECT d, row_number() OVER (ORDER BY d) AS i FROM (
    SELECT DISTINCT TRY_CAST(anomesdia AS INTEGER) AS d FROM registry_snapshots
    WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
), snap AS (
  SELECT s.d, dates.i, s.k, s.name FROM (
    SELECT TRY_CAST(anomesdia AS INTEGER) AS d, num_cpfcnpj AS k, des_nome_cliente_razao_social AS name,
           row_number() OVER (PARTITION BY anomesdia, num_cpfcnpj
                              ORDER BY des_nome_cliente_razao_social ASC NULLS LAST, des_cpfcnpj_status ASC NULLS LAST) AS rn
    FROM registry_snapshots
    WHERE filial = '0001' AND num_cpfcnpj IS NOT NULL AND regexp_full_match(anomesdia, '[0-9]{8}')
  ) s JOIN dates ON dates.d = s.d WHERE rn = 1
), starts AS (
  SELECT *, CASE WHEN lag(i) OVER w IS NULL OR lag(i) OVER w <> i - 1
                   OR lag(name) OVER w IS DISTINCT FROM name THEN 1 ELSE 0 END AS st
  FROM snap WINDOW w AS (PARTITION BY k ORDER BY i)
), versions AS (
  SELECT *, sum(st) OVER (PARTITION BY k ORDER BY i ROWS UNBOUNDED PRECEDING) AS v FROM starts
), grouped AS (
  SELECT k, v, min(d) AS valid_from, max(i) AS last_i, min(name) AS name FROM versions GROUP BY k, v
)
SELECT g.k AS num_cpfcnpj, CAST(g.valid_from AS INTEGER) AS valid_from, CAST(nd.d AS INTEGER) AS valid_to,
       g.name AS des_nome_cliente_razao_social
FROM grouped g LEFT JOIN dates nd ON nd.i = g.last_i + 1
