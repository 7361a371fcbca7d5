-- Changed companies only, tagged I, A or D, run date 2025-04-27.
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
SELECT k AS cnpj_raiz, razao_social, id_chave_cliente, status_cnpj, 'I' AS acao, DATE '2025-04-27' AS data_processamento
FROM ml WHERE NOT EXISTS (SELECT 1 FROM mp WHERE mp.k = ml.k)
UNION ALL
SELECT k, razao_social, id_chave_cliente, status_cnpj, 'D', DATE '2025-04-27'
FROM mp WHERE NOT EXISTS (SELECT 1 FROM ml WHERE ml.k = mp.k)
UNION ALL
SELECT ml.k, ml.razao_social, ml.id_chave_cliente, ml.status_cnpj, 'A', DATE '2025-04-27'
FROM ml JOIN mp ON ml.k = mp.k
WHERE ml.razao_social <> mp.razao_social OR ml.id_chave_cliente <> mp.id_chave_cliente
