SELECT db_id, agenda, id, refag, kod FROM doc_lines WHERE agenda = 'FA' OR kod IS NOT NULL
