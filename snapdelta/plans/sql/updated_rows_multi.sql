-- Companies on both sides whose name or customer id differ (NULL never differs).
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
SELECT ml.k AS cnpj_raiz, ml.razao_social, ml.id_chave_cliente, ml.status_cnpj FROM ml JOIN mp ON ml.k = mp.k
WHERE ml.razao_social <> mp.razao_social OR ml.id_chave_cliente <> mp.id_chave_cliente
