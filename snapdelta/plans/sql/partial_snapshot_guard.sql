-- Dates with far fewer companies than usual, and the whole copy before each date.
WITH sizes AS (
  SELECT anomesdia::INTEGER AS d, count(DISTINCT num_cpfcnpj) AS n FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}') GROUP BY 1
), middle AS (SELECT median(n) AS m FROM sizes),
spread AS (SELECT m, greatest(median(abs(n - m)), 0.01 * m) AS v FROM sizes, middle GROUP BY m),
judged AS (SELECT d, n, (m - 5 * v)::DOUBLE AS lowest, n < m - 5 * v AS partial FROM sizes, spread)
SELECT d AS snapshot_date, n AS companies, lowest AS lowest_expected, partial,
  CASE WHEN NOT partial THEN (SELECT max(e.d) FROM judged e WHERE e.d < judged.d AND NOT e.partial) END AS compare_with
FROM judged
