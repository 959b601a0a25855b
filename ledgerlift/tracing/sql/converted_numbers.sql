SELECT raw_row_id AS row_id, raw_mnozstvi, raw_pocet, raw_cena, raw_kc, Mnozstvi, Pocet, Cena, Kc
FROM {{raw_and_converted}}
