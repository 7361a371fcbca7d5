-- Establishment inserts, renames and removals for every pair of consecutive valid dates.
WITH dates AS (
  SELECT DISTINCT TRY_CAST(anomesdia AS INTEGER) AS d FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), pairs AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS pd FROM dates
), snap AS (
  SELECT d, k, name, status FROM (
    SELECT TRY_CAST(anomesdia AS INTEGER) AS d, num_cpfcnpj14 AS k, des_nome_cliente_razao_social AS name,
           des_cpfcnpj14_status AS status,
           row_number() OVER (PARTITION BY anomesdia, num_cpfcnpj14
                              ORDER BY des_nome_cliente_razao_social ASC NULLS LAST, des_cpfcnpj14_status ASC NULLS LAST) AS rn
    FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}')
  ) WHERE rn = 1
)
SELECT CAST(pr.d AS INTEGER) AS snapshot_date, CAST(pr.pd AS INTEGER) AS previous_date, a.k AS num_cpfcnpj14,
       a.name AS des_nome_cliente_razao_social, a.status AS des_cpfcnpj14_status, 'I' AS acao
FROM pairs pr JOIN snap a ON a.d = pr.d
WHERE pr.pd IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snap b WHERE b.d = pr.pd AND b.k = a.k)
UNION ALL
SELECT pr.d, pr.pd, b.k, b.name, b.status, 'D'
FROM pairs pr JOIN snap b ON b.d = pr.pd
WHERE NOT EXISTS (SELECT 1 FROM snap a WHERE a.d = pr.d AND a.k = b.k)
UNION ALL
SELECT pr.d, pr.pd, a.k, a.name, a.status, 'A'
FROM pairs pr JOIN snap a ON a.d = pr.d JOIN snap b ON b.d = pr.pd AND b.k = a.k
WHERE a.name <> b.name
