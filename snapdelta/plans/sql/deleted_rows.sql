-- Baseline companies absent from the current snapshot.
WITH ml AS (
  SELECT cnpj_raiz AS k, razao_social, id_chave_cliente, status_cnpj FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY razao_social ASC NULLS LAST,
                                 id_chave_cliente ASC NULLS LAST, status_cnpj ASC NULLS LAST) AS rn
    FROM mesh_snapshots WHERE data = (SELECT max(data) FROM mesh_snapshots)) WHERE rn = 1
), mp AS (
  SELECT cnpj_raiz AS k, razao_social, id_chave_cliente, status_cnpj FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_raiz ORDER BY razao_social ASC NULLS LAST,
                                 id_chave_cliente ASC NULLS LAST, status_cnpj ASC NULLS LAST) AS rn
    FROM mesh_baseline WHERE data = (SELECT max(data) FROM mesh_baseline)) WHERE rn = 1
)
SELECT mp.k AS cnpj_raiz, mp.razao_social, mp.id_chave_cliente, mp.status_cnpj FROM mp
WHERE NOT EXISTS (SELECT 1 FROM ml WHERE ml.k = mp.k)
