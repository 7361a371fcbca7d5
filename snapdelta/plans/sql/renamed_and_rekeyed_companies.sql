-- Vanished and new companies of which at least three quarters of all name words are common, and which are like no other.
WITH sizes AS (
  SELECT anomesdia AS d, count(DISTINCT num_cpfcnpj) AS n FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}') GROUP BY 1
), middle AS (SELECT median(n) AS m FROM sizes),
spread AS (SELECT m, greatest(median(abs(n - m)), 0.01 * m) AS v FROM sizes, middle GROUP BY m),
dates AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM sizes, spread WHERE n >= m - 5 * v),
companies AS (
  SELECT anomesdia AS d, num_cpfcnpj AS k, min(des_nome_cliente_razao_social) AS name FROM registry_snapshots
  WHERE filial = '0001' AND num_cpfcnpj IS NOT NULL GROUP BY ALL
), worded AS (
  SELECT *, list_distinct(regexp_extract_all(nfc_normalize(lower(name)), '[\p{L}\p{N}]+')) AS words FROM companies WHERE name IS NOT NULL
), gone AS (
  SELECT dates.d, dates.p, k, name, words FROM worded JOIN dates ON worded.d = p
  WHERE len(words) > 0 AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.d = dates.d AND c.k = worded.k)
), new AS (
  SELECT dates.d, k, name, words FROM worded JOIN dates ON worded.d = dates.d
  WHERE p IS NOT NULL AND len(words) > 0 AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.d = p AND c.k = worded.k)
), compared AS (
  SELECT gone.d, gone.p, gone.k AS old_key, new.k AS new_key, gone.name AS old_name, new.name AS new_name,
    len(list_intersect(gone.words, new.words)) AS common, len(gone.words) + len(new.words) AS total
  FROM gone JOIN new USING (d)
), matched AS (
  SELECT *, count(*) OVER (PARTITION BY d, old_key) AS of_old, count(*) OVER (PARTITION BY d, new_key) AS of_new
  FROM compared WHERE 4 * common >= 3 * (total - common)
)
SELECT d::INTEGER AS snapshot_date, p::INTEGER AS previous_date, old_key, new_key, old_name, new_name, common / (total - common) AS likeness
FROM matched WHERE of_old = 1 AND of_new = 1 AND old_name <> new_name
