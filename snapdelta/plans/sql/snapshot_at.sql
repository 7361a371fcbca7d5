-- Every registry row of one snapshot date, repeats included.
SELECT * FROM registry_snapshots WHERE anomesdia = '20250405'
