-- Baseline rows, any date, of every company on either side of the value diff.
SELECT * FROM mesh_baseline WHERE cnpj_raiz IN (
  SELECT cnpj_raiz FROM mesh_snapshots WHERE data = (SELECT max(data) FROM mesh_snapshots)
  UNION SELECT cnpj_raiz FROM mesh_baseline WHERE data = (SELECT max(data) FROM mesh_baseline))
