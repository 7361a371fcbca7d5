-- Distinct (company, establishment) pairs of the current snapshot absent from the baseline.
SELECT DISTINCT m.cnpj_raiz, m.cnpj FROM mesh_snapshots m
WHERE m.data = (SELECT max(data) FROM mesh_snapshots)
  AND NOT EXISTS (SELECT 1 FROM mesh_baseline b WHERE b.data = (SELECT max(data) FROM mesh_baseline)
                  AND b.cnpj_raiz = m.cnpj_raiz AND b.cnpj = m.cnpj)
