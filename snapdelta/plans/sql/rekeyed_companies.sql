-- Names that leave exactly one company key and appear under exactly one new key at the next date.
WITH dates AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (
    SELECT DISTINCT anomesdia AS d FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
), companies AS (
  SELECT anomesdia AS d, num_cpfcnpj AS k, min(des_nome_cliente_razao_social) AS name
  FROM registry_snapshots WHERE filial = '0001' AND num_cpfcnpj IS NOT NULL GROUP BY ALL
), gone AS (
  SELECT dates.d, p, name, min(k) AS old_key FROM companies JOIN dates ON companies.d = p
  WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.d = dates.d AND c.k = companies.k)
  GROUP BY ALL HAVING count(*) = 1
), new AS (
  SELECT dates.d, name, min(k) AS new_key FROM companies JOIN dates ON companies.d = dates.d
  WHERE p IS NOT NULL AND name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.d = p AND c.k = companies.k)
  GROUP BY ALL HAVING count(*) = 1
)
SELECT d::INTEGER AS snapshot_date, p::INTEGER AS previous_date, old_key, new_key, name AS des_nome_cliente_razao_social
FROM gone JOIN new USING (d, name)
