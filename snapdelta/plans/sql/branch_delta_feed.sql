-- New or renamed establishments between the two newest valid snapshot dates,
-- each repeated per matching crosswalk row (NULL id when none matches).
WITH dates AS (
  SELECT DISTINCT TRY_CAST(anomesdia AS INTEGER) AS d FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), l AS (SELECT max(d) AS d FROM dates),
p AS (SELECT max(d) AS d FROM dates WHERE d < (SELECT d FROM l)),
ranked AS (
  SELECT TRY_CAST(anomesdia AS INTEGER) AS d, num_cpfcnpj14, des_nome_cliente_razao_social, des_cpfcnpj14_status,
         row_number() OVER (PARTITION BY anomesdia, num_cpfcnpj14
                            ORDER BY des_nome_cliente_razao_social ASC NULLS LAST, des_cpfcnpj14_status ASC NULLS LAST) AS rn
  FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}')
    AND TRY_CAST(anomesdia AS INTEGER) IN ((SELECT d FROM l), (SELECT d FROM p))
), sl AS (SELECT * FROM ranked WHERE rn = 1 AND d = (SELECT d FROM l)),
sp AS (SELECT * FROM ranked WHERE rn = 1 AND d = (SELECT d FROM p)),
delta AS (
  SELECT sl.num_cpfcnpj14, sl.des_nome_cliente_razao_social, sl.des_cpfcnpj14_status FROM sl
  WHERE NOT EXISTS (SELECT 1 FROM sp WHERE sp.num_cpfcnpj14 = sl.num_cpfcnpj14)
  UNION ALL
  SELECT sl.num_cpfcnpj14, sl.des_nome_cliente_razao_social, sl.des_cpfcnpj14_status FROM sl
  JOIN sp ON sp.num_cpfcnpj14 = sl.num_cpfcnpj14
  WHERE sl.des_nome_cliente_razao_social <> sp.des_nome_cliente_razao_social
)
SELECT delta.*, x.id_chave_dynamics FROM delta
LEFT JOIN branch_crosswalk x ON x.num_cpfcnpj14 = delta.num_cpfcnpj14
