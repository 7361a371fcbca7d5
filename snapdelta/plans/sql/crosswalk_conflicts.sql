-- Company keys mapped to two or more distinct downstream ids.
SELECT num_cpfcnpj, list_sort(list(DISTINCT id_chave_dynamics)) AS ids,
       CAST(count(DISTINCT id_chave_dynamics) AS INTEGER) AS id_count
FROM root_crosswalk WHERE num_cpfcnpj IS NOT NULL AND id_chave_dynamics IS NOT NULL
GROUP BY num_cpfcnpj HAVING count(DISTINCT id_chave_dynamics) >= 2
