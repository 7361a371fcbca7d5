-- Newest date of each table and whether a refresh is due.
SELECT (SELECT max(data) FROM mesh_snapshots) AS mesh_latest, (SELECT max(data) FROM mesh_baseline) AS baseline_latest,
       coalesce((SELECT max(data) FROM mesh_snapshots) > (SELECT max(data) FROM mesh_baseline), false) AS refresh_due
