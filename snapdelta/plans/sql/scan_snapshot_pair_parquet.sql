-- Current rows at their newest date and baseline rows at theirs, tagged.
SELECT 'last' AS side, * FROM mesh_snapshots WHERE data = (SELECT max(data) FROM mesh_snapshots)
UNION ALL
SELECT 'prev' AS side, * FROM mesh_baseline WHERE data = (SELECT max(data) FROM mesh_baseline)
