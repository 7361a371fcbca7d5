-- Keys where the previous company snapshot plus the delta feed differs from the newest one.
WITH dates AS (
  SELECT DISTINCT TRY_CAST(anomesdia AS INTEGER) AS d FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), l AS (SELECT (SELECT max(d) FROM dates) AS d), p AS (SELECT (SELECT max(d) FROM dates WHERE d < (SELECT max(d) FROM dates)) AS d),
ranked AS (
  SELECT TRY_CAST(anomesdia AS INTEGER) AS d, num_cpfcnpj AS k, des_nome_cliente_razao_social AS name, des_cpfcnpj_status AS status,
         row_number() OVER (PARTITION BY anomesdia, num_cpfcnpj
                            ORDER BY des_nome_cliente_razao_social ASC NULLS LAST, des_cpfcnpj_status ASC NULLS LAST) AS rn
  FROM registry_snapshots
  WHERE filial = '0001' AND regexp_full_match(anomesdia, '[0-9]{8}')
), sl AS (SELECT * FROM ranked WHERE rn = 1 AND d = (SELECT d FROM l)),
sp AS (SELECT * FROM ranked WHERE rn = 1 AND d = (SELECT d FROM p)),
replay AS (
  SELECT sp.k, CASE WHEN sl.k IS NOT NULL AND sl.name <> sp.name THEN sl.name ELSE sp.name END AS name
  FROM sp LEFT JOIN sl ON sl.k = sp.k WHERE sp.k IS NOT NULL
  UNION ALL
  SELECT sl.k, sl.name FROM sl WHERE sl.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sp WHERE sp.k = sl.k)
)
SELECT r.k AS num_cpfcnpj, r.name AS replayed_name, sl.name AS last_name,
       CASE WHEN sl.k IS NULL THEN 'not_removed' ELSE 'name_not_updated' END AS reason
FROM replay r LEFT JOIN sl ON sl.k = r.k
WHERE sl.k IS NULL OR r.name IS DISTINCT FROM sl.name
