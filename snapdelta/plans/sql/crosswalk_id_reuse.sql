-- Downstream ids assigned to two or more distinct keys, per entity.
SELECT 'branch' AS entity, id_chave_dynamics, count(DISTINCT num_cpfcnpj14) AS keys,
       min(num_cpfcnpj14) AS first_key, max(num_cpfcnpj14) AS last_key
FROM branch_crosswalk WHERE num_cpfcnpj14 IS NOT NULL AND id_chave_dynamics IS NOT NULL
GROUP BY id_chave_dynamics HAVING count(DISTINCT num_cpfcnpj14) >= 2
UNION ALL
SELECT 'root', id_chave_dynamics, count(DISTINCT num_cpfcnpj), min(num_cpfcnpj), max(num_cpfcnpj)
FROM root_crosswalk WHERE num_cpfcnpj IS NOT NULL AND id_chave_dynamics IS NOT NULL
GROUP BY id_chave_dynamics HAVING count(DISTINCT num_cpfcnpj) >= 2
