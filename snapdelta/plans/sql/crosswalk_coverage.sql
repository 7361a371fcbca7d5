-- Keys of the newest date with none, one or several non-NULL downstream ids.
WITH l AS (SELECT max(anomesdia) AS d FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}')),
rk AS (SELECT DISTINCT num_cpfcnpj AS k FROM registry_snapshots WHERE anomesdia = (SELECT d FROM l) AND filial = '0001'),
bk AS (SELECT DISTINCT num_cpfcnpj14 AS k FROM registry_snapshots WHERE anomesdia = (SELECT d FROM l)),
rc AS (SELECT k, (SELECT count(*) FROM root_crosswalk x WHERE x.num_cpfcnpj = rk.k AND x.id_chave_dynamics IS NOT NULL) AS n FROM rk),
bc AS (SELECT k, (SELECT count(*) FROM branch_crosswalk x WHERE x.num_cpfcnpj14 = bk.k AND x.id_chave_dynamics IS NOT NULL) AS n FROM bk)
SELECT 'root' AS entity, count(*) AS keys, count(*) FILTER (WHERE n = 0) AS without_id,
       count(*) FILTER (WHERE n = 1) AS one_id, count(*) FILTER (WHERE n >= 2) AS several_ids FROM rc
UNION ALL
SELECT 'branch', count(*), count(*) FILTER (WHERE n = 0), count(*) FILTER (WHERE n = 1), count(*) FILTER (WHERE n >= 2) FROM bc
