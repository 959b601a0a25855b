SELECT db_id, linked_server, db_name FROM source_databases ORDER BY db_id LIMIT 1
