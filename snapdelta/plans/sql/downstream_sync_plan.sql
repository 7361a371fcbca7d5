-- Create, update and close commands, each kind stated on its own.
WITH dates AS (SELECT DISTINCT anomesdia AS d FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}') ORDER BY d DESC LIMIT 2),
companies AS (
    SELECT anomesdia = (SELECT max(d) FROM dates) AS is_last, num_cpfcnpj AS k, des_nome_cliente_razao_social AS n, des_cpfcnpj_status AS s
    FROM registry_snapshots
    WHERE anomesdia IN (SELECT d FROM dates) AND filial = '0001' AND num_cpfcnpj IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY anomesdia, k ORDER BY n NULLS LAST, s NULLS LAST) = 1
),
l AS (SELECT k, n, s FROM companies WHERE is_last),
p AS (SELECT k, n, s FROM companies WHERE NOT is_last),
ids AS (
    SELECT DISTINCT num_cpfcnpj AS k, id_chave_dynamics AS id FROM root_crosswalk WHERE num_cpfcnpj IS NOT NULL AND id_chave_dynamics IS NOT NULL
),
own AS (SELECT * FROM ids WHERE id IN (SELECT id FROM ids GROUP BY id HAVING count(*) = 1))
SELECT 'create' AS command, k AS num_cpfcnpj, NULL AS id_chave_dynamics, n AS des_nome_cliente_razao_social, s AS des_cpfcnpj_status
FROM l WHERE k NOT IN (SELECT k FROM ids)
UNION ALL
SELECT 'update', l.k, id, l.n, l.s FROM l JOIN own USING (k)
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.k = l.k AND p.n IS NOT DISTINCT FROM l.n AND p.s IS NOT DISTINCT FROM l.s)
UNION ALL
SELECT 'close', p.k, id, p.n, p.s FROM p JOIN own USING (k)
WHERE NOT EXISTS (SELECT 1 FROM registry_snapshots r WHERE r.anomesdia = (SELECT max(d) FROM dates) AND r.num_cpfcnpj = p.k)
