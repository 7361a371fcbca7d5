-- Companies whose published name or status differs (NULL as a value) from the
-- registry head-office row of the same date.
WITH r AS (
  SELECT TRY_CAST(anomesdia AS INTEGER) AS d, num_cpfcnpj AS k, des_nome_cliente_razao_social AS name, des_cpfcnpj_status AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY anomesdia, num_cpfcnpj ORDER BY des_nome_cliente_razao_social ASC NULLS LAST, des_cpfcnpj_status ASC NULLS LAST) AS rn
    FROM registry_snapshots WHERE filial = '0001' AND regexp_full_match(anomesdia, '[0-9]{8}')) WHERE rn = 1
), m AS (
  SELECT data AS d, cnpj_raiz AS k, razao_social AS name, status_cnpj AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY data, cnpj_raiz ORDER BY razao_social ASC NULLS LAST, id_chave_cliente ASC NULLS LAST, status_cnpj ASC NULLS LAST) AS rn
    FROM mesh_snapshots WHERE data IS NOT NULL AND cnpj_ordem = '0001') WHERE rn = 1
)
SELECT CAST(r.d AS INTEGER) AS snapshot_date, r.k AS num_cpfcnpj, r.name AS registry_name, m.name AS mesh_name, r.status AS registry_status, m.status AS mesh_status
FROM r JOIN m ON m.d = r.d AND m.k = r.k
WHERE r.name IS DISTINCT FROM m.name OR r.status IS DISTINCT FROM m.status
