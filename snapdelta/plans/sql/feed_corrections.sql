-- The company feed of each date from the rows known at 08:00 UTC on the next day, against the one from all rows.
WITH rows_of AS (
  SELECT anomesdia AS d, num_cpfcnpj AS k, filial, des_nome_cliente_razao_social AS name, des_cpfcnpj_status AS status, ts_carga AS t
  FROM registry_arrivals
  WHERE regexp_full_match(anomesdia, '[0-9]{8}') AND strftime(try_strptime(anomesdia, '%Y%m%d'), '%Y%m%d') = anomesdia
), days AS (SELECT DISTINCT d, strptime(d, '%Y%m%d') + INTERVAL 32 HOUR AS sent FROM rows_of),
seen AS (
  SELECT days.d AS day, 'right' AS feed, rows_of.* FROM days JOIN rows_of ON rows_of.d <= days.d
  UNION ALL
  SELECT days.d, 'sent', rows_of.* FROM days JOIN rows_of ON rows_of.d <= days.d AND t::TIMESTAMP <= sent
), compared AS (SELECT day, feed, max(d) AS p FROM seen WHERE d < day GROUP BY ALL),
images AS (
  SELECT day, feed, d, p, k, name, status FROM seen JOIN compared USING (day, feed) WHERE filial = '0001' AND d IN (day, p)
  QUALIFY row_number() OVER (PARTITION BY day, feed, d, k ORDER BY name NULLS LAST, status NULLS LAST) = 1
), feeds AS (
  SELECT l.day, l.feed, l.k, l.name, l.status
  FROM images l LEFT JOIN images o ON o.day = l.day AND o.feed = l.feed AND o.d = o.p AND o.k = l.k
  WHERE l.d = l.day AND (o.day IS NULL OR o.name <> l.name)
), r AS (SELECT * FROM feeds WHERE feed = 'right'), s AS (SELECT * FROM feeds WHERE feed = 'sent')
SELECT coalesce(r.day, s.day)::INTEGER AS snapshot_date, coalesce(r.k, s.k) AS num_cpfcnpj,
  CASE WHEN s.day IS NULL THEN 'add' WHEN r.day IS NULL THEN 'withdraw' ELSE 'change' END AS correction,
  CASE WHEN r.day IS NULL THEN s.name ELSE r.name END AS des_nome_cliente_razao_social,
  CASE WHEN r.day IS NULL THEN s.status ELSE r.status END AS des_cpfcnpj_status
FROM r FULL JOIN s ON r.day = s.day AND coalesce(r.k, chr(1)) = coalesce(s.k, chr(1))
WHERE r.day IS NULL OR s.day IS NULL OR r.name IS DISTINCT FROM s.name OR r.status IS DISTINCT FROM s.status
