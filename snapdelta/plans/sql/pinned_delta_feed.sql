-- Company delta feed between 20250426 and 20250308.
WITH dates AS (
  SELECT DISTINCT TRY_CAST(anomesdia AS INTEGER) AS d FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), l AS (SELECT 20250426 AS d), p AS (SELECT 20250308 AS d),
ranked AS (
  SELECT TRY_CAST(anomesdia AS INTEGER) AS d, num_cpfcnpj AS k, des_nome_cliente_razao_social AS name, des_cpfcnpj_status AS status,
         row_number() OVER (PARTITION BY anomesdia, num_cpfcnpj
                            ORDER BY des_nome_cliente_razao_social ASC NULLS LAST, des_cpfcnpj_status ASC NULLS LAST) AS rn
  FROM registry_snapshots
  WHERE filial = '0001' AND regexp_full_match(anomesdia, '[0-9]{8}')
), sl AS (SELECT * FROM ranked WHERE rn = 1 AND d = (SELECT d FROM l)),
sp AS (SELECT * FROM ranked WHERE rn = 1 AND d = (SELECT d FROM p)),
delta AS (
  SELECT k, name, status FROM sl WHERE NOT EXISTS (SELECT 1 FROM sp WHERE sp.k = sl.k)
  UNION ALL
  SELECT sl.k, sl.name, sl.status FROM sl JOIN sp ON sp.k = sl.k WHERE sl.name <> sp.name
)
SELECT delta.k AS num_cpfcnpj, delta.name AS des_nome_cliente_razao_social, delta.status AS des_cpfcnpj_status,
       x.id_chave_dynamics
FROM delta LEFT JOIN root_crosswalk x ON x.num_cpfcnpj = delta.k
