-- Establishments per (older status, newer status) over keys on both newest dates.
WITH dates AS (
  SELECT DISTINCT TRY_CAST(anomesdia AS INTEGER) AS d FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), l AS (SELECT (SELECT max(d) FROM dates) AS d), p AS (SELECT (SELECT max(d) FROM dates WHERE d < (SELECT max(d) FROM dates)) AS d),
ranked AS (
  SELECT TRY_CAST(anomesdia AS INTEGER) AS d, num_cpfcnpj14 AS k, des_nome_cliente_razao_social AS name, des_cpfcnpj14_status AS status,
         row_number() OVER (PARTITION BY anomesdia, num_cpfcnpj14
                            ORDER BY des_nome_cliente_razao_social ASC NULLS LAST, des_cpfcnpj14_status ASC NULLS LAST) AS rn
  FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), sl AS (SELECT * FROM ranked WHERE rn = 1 AND d = (SELECT d FROM l)),
sp AS (SELECT * FROM ranked WHERE rn = 1 AND d = (SELECT d FROM p))
SELECT sp.status AS status_prev, sl.status AS status_last, count(*) AS establishments
FROM sl JOIN sp ON sp.k = sl.k GROUP BY ALL
