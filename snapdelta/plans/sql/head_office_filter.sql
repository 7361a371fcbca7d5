-- Head-office rows of the newest valid snapshot, repeats included.
SELECT * FROM registry_snapshots
WHERE filial = '0001' AND anomesdia = (
  SELECT max(anomesdia) FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
