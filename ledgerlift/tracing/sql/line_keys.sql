SELECT db_id, agenda, id, agenda || '-' || id AS line_key FROM doc_lines
