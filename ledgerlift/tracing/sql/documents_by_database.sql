SELECT tenant, db_name, load_rank, db_id, agenda, id, cislo
FROM doc_headers JOIN {{ranked_databases}} USING (db_id)
