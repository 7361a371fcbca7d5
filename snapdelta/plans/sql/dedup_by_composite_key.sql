-- One row per establishment composite key of the current snapshot.
SELECT data, cnpj_raiz, cnpj9, cnpj_basico, cnpj_ordem, cnpj_dv, cnpj, razao_social, id_chave_cliente, id_cliente, status_cnpj, ts_carga FROM (
  SELECT *, row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv, cnpj
                               ORDER BY data ASC NULLS LAST, cnpj_raiz ASC NULLS LAST, cnpj9 ASC NULLS LAST, razao_social ASC NULLS LAST, id_chave_cliente ASC NULLS LAST, id_cliente ASC NULLS LAST, status_cnpj ASC NULLS LAST, ts_carga ASC NULLS LAST) AS rn
  FROM mesh_snapshots WHERE data = (SELECT max(data) FROM mesh_snapshots)) WHERE rn = 1
