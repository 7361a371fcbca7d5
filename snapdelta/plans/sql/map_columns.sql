-- The current snapshot under the registry's column names.
SELECT lpad(CAST(data AS VARCHAR), 8, '0') AS anomesdia, cnpj_raiz AS num_cpfcnpj, cnpj AS num_cpfcnpj14,
       cnpj_ordem AS filial, razao_social AS des_nome_cliente_razao_social, status_cnpj AS des_cpfcnpj_status
FROM mesh_snapshots WHERE data = (SELECT max(data) FROM mesh_snapshots)
