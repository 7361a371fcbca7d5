-- Every head office of the newest valid snapshot, one row per company, with
-- each matching crosswalk id.
WITH l AS (
  SELECT max(TRY_CAST(anomesdia AS INTEGER)) AS d FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), ranked AS (
  SELECT num_cpfcnpj, des_nome_cliente_razao_social, des_cpfcnpj_status,
         row_number() OVER (PARTITION BY num_cpfcnpj
                            ORDER BY des_nome_cliente_razao_social ASC NULLS LAST, des_cpfcnpj_status ASC NULLS LAST) AS rn
  FROM registry_snapshots
  WHERE filial = '0001' AND anomesdia = lpad(CAST((SELECT d FROM l) AS VARCHAR), 8, '0')
)
SELECT r.num_cpfcnpj, r.des_nome_cliente_razao_social, r.des_cpfcnpj_status, x.id_chave_dynamics
FROM ranked r LEFT JOIN root_crosswalk x ON x.num_cpfcnpj = r.num_cpfcnpj
WHERE r.rn = 1
