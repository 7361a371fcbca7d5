-- Establishment columns of every row of the newest valid snapshot.
SELECT num_cpfcnpj14, des_nome_cliente_razao_social, des_cpfcnpj14_status FROM registry_snapshots
WHERE anomesdia = (SELECT max(anomesdia) FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
