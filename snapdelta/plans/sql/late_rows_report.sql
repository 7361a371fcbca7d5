-- Per published date: rows, load window, the next date's first load and the
-- rows loaded after it (NULL for the newest date).
WITH firsts AS (
  SELECT data, min(ts_carga) AS first_load FROM mesh_snapshots WHERE data IS NOT NULL GROUP BY data
), nexts AS (
  SELECT data, lead(first_load) OVER (ORDER BY data) AS next_first_load FROM firsts
)
SELECT m.data, count(*) AS rows, min(m.ts_carga) AS first_load, max(m.ts_carga) AS last_load,
       n.next_first_load,
       CASE WHEN n.next_first_load IS NOT NULL THEN count(*) FILTER (WHERE m.ts_carga > n.next_first_load) END AS late_rows
FROM mesh_snapshots m LEFT JOIN nexts n ON n.data = m.data
GROUP BY m.data, n.next_first_load
