-- Every company of either side labelled by name presence and changes.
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
SELECT coalesce(ml.k, mp.k) AS cnpj_raiz, coalesce(ml.razao_social, mp.razao_social) AS razao_social,
       coalesce(ml.id_chave_cliente, mp.id_chave_cliente) AS id_chave_cliente,
       coalesce(ml.status_cnpj, mp.status_cnpj) AS status_cnpj,
       CASE WHEN ml.razao_social IS NOT NULL AND mp.razao_social IS NULL THEN 'I'
            WHEN ml.razao_social IS NULL AND mp.razao_social IS NOT NULL THEN 'D'
            WHEN ml.razao_social <> mp.razao_social OR ml.id_chave_cliente <> mp.id_chave_cliente THEN 'A' END AS acao,
       DATE '2025-04-27' AS data_processamento
FROM ml FULL OUTER JOIN mp ON ml.k = mp.k
