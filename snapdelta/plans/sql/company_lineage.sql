-- Companies followed over key changes: keys linked by a name that moved from one key to one other.
WITH RECURSIVE sizes AS (
  SELECT anomesdia AS d, count(DISTINCT num_cpfcnpj) AS n FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}') GROUP BY 1
), middle AS (SELECT median(n) AS m FROM sizes),
spread AS (SELECT m, greatest(median(abs(n - m)), 0.01 * m) AS v FROM sizes, middle GROUP BY m),
dates AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM sizes, spread WHERE n >= m - 5 * v),
companies AS (
  SELECT anomesdia AS d, num_cpfcnpj AS k, min(des_nome_cliente_razao_social) AS name FROM registry_snapshots
  WHERE filial = '0001' AND num_cpfcnpj IS NOT NULL AND regexp_full_match(anomesdia, '[0-9]{8}') GROUP BY ALL
), gone AS (
  SELECT dates.d, name, min(k) AS k FROM companies JOIN dates ON companies.d = p
  WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.d = dates.d AND c.k = companies.k)
  GROUP BY ALL HAVING count(*) = 1
), new AS (
  SELECT dates.d, name, min(k) AS k FROM companies JOIN dates ON companies.d = dates.d
  WHERE p IS NOT NULL AND name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.d = p AND c.k = companies.k)
  GROUP BY ALL HAVING count(*) = 1
), links AS (
  SELECT gone.k AS a, new.k AS b FROM gone JOIN new USING (d, name)
  UNION SELECT new.k, gone.k FROM gone JOIN new USING (d, name)
), spans AS (SELECT k, min(d)::INTEGER AS first_date, max(d)::INTEGER AS last_date FROM companies GROUP BY k),
reached AS (SELECT k, k AS other FROM spans UNION SELECT reached.k, links.b FROM reached JOIN links ON reached.other = links.a)
SELECT reached.k AS num_cpfcnpj, arg_min(o.k, (o.first_date, o.k)) AS company_id,
  any_value(own.first_date) AS first_date, any_value(own.last_date) AS last_date
FROM reached JOIN spans o ON o.k = reached.other JOIN spans own ON own.k = reached.k GROUP BY reached.k
