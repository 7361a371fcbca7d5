-- Greatest anomesdia made of exactly eight digits.
SELECT CAST(max(TRY_CAST(anomesdia AS INTEGER)) AS INTEGER) AS latest_date FROM registry_snapshots
WHERE regexp_full_match(anomesdia, '[0-9]{8}')
