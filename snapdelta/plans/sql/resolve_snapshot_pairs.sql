-- Per run request: the dates to compare, or why it cannot run.
WITH dates AS (
  SELECT DISTINCT TRY_CAST(anomesdia AS INTEGER) AS d FROM registry_snapshots
  WHERE regexp_full_match(anomesdia, '[0-9]{8}')
), r AS (
  SELECT *,
    CASE WHEN last_partition_date IS NOT NULL AND last_partition_date <> 0 THEN last_partition_date
         ELSE (SELECT max(d) FROM dates) END AS ld,
    last_partition_date IS NOT NULL AND last_partition_date <> 0 AS lset,
    previous_partition_date IS NOT NULL AND previous_partition_date <> 0 AS pset
  FROM run_requests
), r2 AS (
  SELECT *,
    CASE WHEN type_process IS DISTINCT FROM 'delta' THEN NULL
         WHEN pset THEN previous_partition_date
         ELSE (SELECT max(d) FROM dates WHERE d < r.ld) END AS pd
  FROM r
), o AS (
  SELECT *, CASE
    WHEN NOT coalesce(is_to_process, false) THEN 'skipped'
    WHEN base IS NULL OR base NOT IN ('CNPJ9', 'CNPJ14') THEN 'bad_entity'
    WHEN type_process IS NULL OR type_process NOT IN ('delta', 'full') THEN 'bad_mode'
    WHEN ld IS NULL THEN 'missing_date'
    WHEN lset AND ld NOT IN (SELECT d FROM dates) THEN 'missing_date'
    WHEN type_process = 'delta' AND pset AND previous_partition_date NOT IN (SELECT d FROM dates) THEN 'missing_date'
    WHEN type_process = 'delta' AND pd IS NULL THEN 'no_previous'
    ELSE 'ok' END AS outcome
  FROM r2
)
SELECT request_id, base, type_process,
       CAST(CASE WHEN outcome = 'ok' THEN ld END AS INTEGER) AS last_date,
       CAST(CASE WHEN outcome = 'ok' THEN pd END AS INTEGER) AS prev_date, outcome
FROM o
