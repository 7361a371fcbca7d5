-- Head offices of the newest date whose key the date before lacks.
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
sp AS (SELECT * FROM ranked WHERE rn = 1 AND d = (SELECT d FROM p))
SELECT k AS num_cpfcnpj, name AS des_nome_cliente_razao_social, status AS des_cpfcnpj_status FROM sl
WHERE NOT EXISTS (SELECT 1 FROM sp WHERE sp.k = sl.k)
