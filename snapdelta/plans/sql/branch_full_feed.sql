-- Every establishment of the newest valid snapshot, one row per establishment, with
-- each matching crosswalk id.
WITH l AS (
  SELECT max(TRY_CAST(anomesdia AS INTEGER)) AS d FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), ranked AS (
  SELECT num_cpfcnpj14, des_nome_cliente_razao_social, des_cpfcnpj14_status,
         row_number() OVER (PARTITION BY num_cpfcnpj14
                            ORDER BY des_nome_cliente_razao_social ASC NULLS LAST, des_cpfcnpj14_status ASC NULLS LAST) AS rn
  FROM registry_snapshots
  WHERE anomesdia = lpad(CAST((SELECT d FROM l) AS VARCHAR), 8, '0')
)
SELECT r.num_cpfcnpj14, r.des_nome_cliente_razao_social, r.des_cpfcnpj14_status, x.id_chave_dynamics
FROM ranked r LEFT JOIN branch_crosswalk x ON x.num_cpfcnpj14 = r.num_cpfcnpj14
WHERE r.rn = 1
