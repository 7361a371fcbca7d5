-- Wanted dates (run-request pins plus the two newest valid dates) with role,
-- row count and existence.
WITH valid AS (
  SELECT TRY_CAST(anomesdia AS INTEGER) AS d, count(*) AS n FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}') GROUP BY 1
), l AS (SELECT max(d) AS d FROM valid),
p AS (SELECT max(d) AS d FROM valid WHERE d < (SELECT d FROM l)),
wanted AS (
  SELECT last_partition_date AS d FROM run_requests WHERE last_partition_date IS NOT NULL AND last_partition_date <> 0
  UNION SELECT previous_partition_date FROM run_requests WHERE previous_partition_date IS NOT NULL AND previous_partition_date <> 0
  UNION SELECT d FROM l WHERE d IS NOT NULL
  UNION SELECT d FROM p WHERE d IS NOT NULL
)
SELECT CAST(w.d AS INTEGER) AS snapshot_date,
       CASE WHEN w.d = (SELECT d FROM l) THEN 'last' WHEN w.d = (SELECT d FROM p) THEN 'prev' ELSE '' END AS role,
       CAST(coalesce(v.n, 0) AS BIGINT) AS row_count,
       coalesce(v.n, 0) > 0 AS found
FROM wanted w LEFT JOIN valid v ON v.d = w.d
