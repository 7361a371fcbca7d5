-- Renames between the newest two dates in which only case, spacing or the Unicode normal form changed.
WITH dates AS (
  SELECT DISTINCT anomesdia AS d FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), newest AS (SELECT d, row_number() OVER (ORDER BY d DESC) AS age FROM dates),
rows_of AS (
  SELECT 'root' AS entity, num_cpfcnpj AS k, des_nome_cliente_razao_social AS name, anomesdia FROM registry_snapshots WHERE filial = '0001'
  UNION ALL
  SELECT 'branch', num_cpfcnpj14, des_nome_cliente_razao_social, anomesdia FROM registry_snapshots
), named AS (
  SELECT entity, k, age, min(name) AS name FROM rows_of JOIN newest ON anomesdia = d
  WHERE age <= 2 AND k IS NOT NULL GROUP BY entity, k, age
), renamed AS (
  SELECT entity, k, p.name AS a, l.name AS b FROM named p JOIN named l USING (entity, k)
  WHERE p.age = 2 AND l.age = 1 AND p.name <> l.name
), spaced AS (
  SELECT *, trim(regexp_replace(a, '[\s\v\p{Z}\x{85}]+', ' ', 'g')) AS sa, trim(regexp_replace(b, '[\s\v\p{Z}\x{85}]+', ' ', 'g')) AS sb FROM renamed
)
SELECT entity, k AS entity_key, a AS name_prev, b AS name_last,
  nfc_normalize(sa) <> nfc_normalize(sb) AS case_differs,
  nfc_normalize(lower(a)) <> nfc_normalize(lower(b)) AS spacing_differs,
  lower(sa) <> lower(sb) AS form_differs
FROM spaced WHERE nfc_normalize(lower(sa)) = nfc_normalize(lower(sb))
