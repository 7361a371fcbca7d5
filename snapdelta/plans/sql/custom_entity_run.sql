-- Requests for bank accounts, resolved against the published dates, with the accounts that each of them asks for.
WITH dates AS (SELECT DISTINCT data AS d FROM mesh_snapshots),
asked AS (
    SELECT request_id, type_process,
           CASE WHEN coalesce(last_partition_date, 0) <> 0 THEN last_partition_date ELSE (SELECT max(d) FROM dates) END AS l,
           nullif(previous_partition_date, 0) AS p
    FROM run_requests WHERE base = 'CONTA' AND is_to_process AND type_process IN ('delta', 'full')
),
chosen AS (
    SELECT request_id, type_process, l, coalesce(p, (SELECT max(d) FROM dates WHERE d < l)) AS p FROM asked
),
ok AS (
    SELECT * FROM chosen
    WHERE l IN (SELECT d FROM dates) AND (type_process = 'full' OR p IN (SELECT d FROM dates))
),
accounts AS (
    SELECT data, id_chave_cliente, razao_social, cnpj_raiz, status_cnpj
    FROM mesh_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY data, id_chave_cliente
        ORDER BY razao_social NULLS LAST, cnpj_raiz NULLS LAST, status_cnpj NULLS LAST
    ) = 1
)
SELECT ok.request_id, n.id_chave_cliente, n.razao_social, n.cnpj_raiz, n.status_cnpj
FROM ok
JOIN accounts n ON n.data = ok.l
LEFT JOIN accounts o ON ok.type_process = 'delta' AND o.data = ok.p AND o.id_chave_cliente = n.id_chave_cliente
WHERE ok.type_process = 'full' OR o.data IS NULL
   OR coalesce(n.razao_social <> o.razao_social, false) OR coalesce(n.cnpj_raiz <> o.cnpj_raiz, false)
