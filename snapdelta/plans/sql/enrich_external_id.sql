-- Every raw establishment row of the newest date with each matching id.
SELECT r.num_cpfcnpj14, r.des_nome_cliente_razao_social, r.des_cpfcnpj14_status, x.id_chave_dynamics
FROM registry_snapshots r LEFT JOIN branch_crosswalk x ON x.num_cpfcnpj14 = r.num_cpfcnpj14
WHERE r.anomesdia = (SELECT max(anomesdia) FROM registry_snapshots WHERE regexp_full_match(anomesdia, '[0-9]{8}'))
