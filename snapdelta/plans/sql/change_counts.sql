-- Inserted, renamed, removed and unchanged keys per entity, newest two dates.
SELECT * FROM (WITH dates AS (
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
sp AS (SELECT * FROM ranked WHERE rn = 1 AND d = (SELECT d FROM p))
SELECT 'root' AS entity,
  (SELECT count(*) FROM sl WHERE sl.k IS NULL OR NOT EXISTS (SELECT 1 FROM sp WHERE sp.k = sl.k)) AS inserted,
  (SELECT count(*) FROM sl JOIN sp ON sp.k = sl.k WHERE sl.name <> sp.name) AS updated,
  (SELECT count(*) FROM sp WHERE sp.k IS NULL OR NOT EXISTS (SELECT 1 FROM sl WHERE sl.k = sp.k)) AS deleted,
  (SELECT count(*) FROM sl JOIN sp ON sp.k = sl.k WHERE NOT coalesce(sl.name <> sp.name, false)) AS unchanged
)
UNION ALL
SELECT * FROM (WITH dates AS (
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
SELECT 'branch' AS entity,
  (SELECT count(*) FROM sl WHERE sl.k IS NULL OR NOT EXISTS (SELECT 1 FROM sp WHERE sp.k = sl.k)) AS inserted,
  (SELECT count(*) FROM sl JOIN sp ON sp.k = sl.k WHERE sl.name <> sp.name) AS updated,
  (SELECT count(*) FROM sp WHERE sp.k IS NULL OR NOT EXISTS (SELECT 1 FROM sl WHERE sl.k = sp.k)) AS deleted,
  (SELECT count(*) FROM sl JOIN sp ON sp.k = sl.k WHERE NOT coalesce(sl.name <> sp.name, false)) AS unchanged
)
