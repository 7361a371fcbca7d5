-- The newest registry and published rows and all downstream ids of each company.
WITH registry AS (
  SELECT CASE WHEN regexp_full_match(num_cpfcnpj, '[0-9]{1,8}') THEN lpad(num_cpfcnpj, 9, '0') ELSE num_cpfcnpj END AS k,
    des_nome_cliente_razao_social AS name, des_cpfcnpj_status AS status, coalesce(filial = '0001', false) AS head
  FROM registry_snapshots
  WHERE anomesdia = (SELECT max(anomesdia) FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
), published AS (
  SELECT CASE WHEN regexp_full_match(cnpj_raiz, '[0-9]{1,8}') THEN lpad(cnpj_raiz, 9, '0') ELSE cnpj_raiz END AS k,
    razao_social AS name, status_cnpj AS status, id_chave_cliente AS id1, id_cliente AS id2, coalesce(cnpj_ordem = '0001', false) AS head
  FROM mesh_snapshots WHERE data = (SELECT max(data) FROM mesh_snapshots)
), r AS (
  SELECT * FROM registry WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY head DESC, name NULLS LAST, status NULLS LAST) = 1
), p AS (
  SELECT * FROM published WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY head DESC, name NULLS LAST, status NULLS LAST, id1 NULLS LAST, id2 NULLS LAST) = 1
), ids AS (
  SELECT CASE WHEN regexp_full_match(num_cpfcnpj, '[0-9]{1,8}') THEN lpad(num_cpfcnpj, 9, '0') ELSE num_cpfcnpj END AS k,
    list(DISTINCT id_chave_dynamics ORDER BY id_chave_dynamics) AS ids
  FROM root_crosswalk WHERE id_chave_dynamics IS NOT NULL GROUP BY 1
)
SELECT k AS num_cpfcnpj, coalesce(r.name, p.name) AS des_nome_cliente_razao_social, coalesce(r.status, p.status) AS des_cpfcnpj_status,
  coalesce(id1, id2) AS id_chave_cliente, coalesce(ids, []) AS downstream_ids, r.head IS NOT NULL AS in_registry, p.head IS NOT NULL AS in_published
FROM r FULL JOIN p USING (k) LEFT JOIN ids USING (k)
