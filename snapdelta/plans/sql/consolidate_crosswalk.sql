-- The id to keep for each key, and the surplus ids to merge into it.
WITH pairs AS (
  SELECT 'root' AS entity, CASE WHEN regexp_full_match(num_cpfcnpj, '[0-9]{1,8}') THEN lpad(num_cpfcnpj, 9, '0') ELSE num_cpfcnpj END AS entity_key,
    id_chave_dynamics AS id FROM root_crosswalk
  UNION
  SELECT 'branch', CASE WHEN regexp_full_match(num_cpfcnpj14, '[0-9]{1,13}') THEN lpad(num_cpfcnpj14, 14, '0') ELSE num_cpfcnpj14 END,
    id_chave_dynamics FROM branch_crosswalk
)
SELECT entity, entity_key, min(id) AS id_chave_dynamics, list(id ORDER BY id)[2:] AS surplus_ids
FROM pairs WHERE entity_key IS NOT NULL AND id IS NOT NULL GROUP BY entity, entity_key
