-- Companies absent at valid dates between their first and last presence.
WITH dates AS (
  SELECT DISTINCT anomesdia AS d FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), seen AS (
  SELECT DISTINCT num_cpfcnpj AS k, anomesdia AS d FROM registry_snapshots JOIN dates ON anomesdia = d
  WHERE filial = '0001' AND num_cpfcnpj IS NOT NULL
), span AS (SELECT k, min(d) AS a, max(d) AS b FROM seen GROUP BY k)
SELECT k AS num_cpfcnpj, list(CAST(dates.d AS INTEGER) ORDER BY dates.d) AS missing_dates
FROM span JOIN dates ON dates.d > a AND dates.d < b ANTI JOIN seen ON seen.k = span.k AND seen.d = dates.d GROUP BY k
