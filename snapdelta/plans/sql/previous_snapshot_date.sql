-- Greatest valid date below the greatest valid date.
WITH d AS (SELECT DISTINCT TRY_CAST(anomesdia AS INTEGER) AS d FROM registry_snapshots
           WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
SELECT CAST(max(d) AS INTEGER) AS previous_date FROM d WHERE d < (SELECT max(d) FROM d)
