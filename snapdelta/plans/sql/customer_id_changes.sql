-- Companies whose smallest customer id differs between consecutive published
-- dates; rows without an id don't count.
WITH dates AS (
  SELECT data AS d, lag(data) OVER (ORDER BY data) AS pd FROM (SELECT DISTINCT data FROM mesh_snapshots WHERE data IS NOT NULL)
), snap AS (
  SELECT data AS d, cnpj_raiz AS k, min(id_chave_cliente) AS id FROM mesh_snapshots
  WHERE data IS NOT NULL AND id_chave_cliente IS NOT NULL GROUP BY ALL
)
SELECT dates.d AS snapshot_date, dates.pd AS previous_date, a.k AS cnpj_raiz, b.id AS id_prev, a.id AS id_last
FROM dates JOIN snap a ON a.d = dates.d JOIN snap b ON b.d = dates.pd AND b.k = a.k
WHERE a.id <> b.id
