-- A date starts an interval of a content unless the date before holds as many copies; the interval ends before the next date that doesn't.
WITH dates AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT anomesdia AS d FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
),
counted AS (
    SELECT i, num_cpfcnpj AS a, num_cpfcnpj14 AS b, filial AS c, des_nome_cliente_razao_social AS n, des_cpfcnpj_status AS s, des_cpfcnpj14_status AS t,
           count(*) AS copies
    FROM registry_snapshots JOIN dates ON anomesdia = d
    GROUP BY ALL
),
neighbours AS (
    SELECT *, row(a, b, c, n, s, t) AS content,
           lag(i) OVER w IS NOT DISTINCT FROM i - 1 AND lag(copies) OVER w = copies AS goes_on
    FROM counted WINDOW w AS (PARTITION BY a, b, c, n, s, t ORDER BY i)
),
runs AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY a, b, c, n, s, t ORDER BY i) AS run FROM neighbours)
SELECT (SELECT d::INT FROM dates WHERE i = min(r.i)) AS valid_from, (SELECT d::INT FROM dates WHERE i = max(r.i) + 1) AS valid_to, copies,
       a AS num_cpfcnpj, b AS num_cpfcnpj14, c AS filial, n AS des_nome_cliente_razao_social, s AS des_cpfcnpj_status, t AS des_cpfcnpj14_status
FROM runs r GROUP BY a, b, c, n, s, t, run, copies
