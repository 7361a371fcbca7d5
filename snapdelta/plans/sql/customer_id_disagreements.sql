-- Published rows whose two customer id columns differ (NULL as a value).
SELECT data, cnpj_raiz, id_chave_cliente, id_cliente, count(*) AS rows
FROM mesh_snapshots WHERE id_chave_cliente IS DISTINCT FROM id_cliente GROUP BY ALL
