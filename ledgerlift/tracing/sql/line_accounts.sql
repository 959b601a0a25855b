SELECT l.db_id, l.agenda, l.id, l.aucet, h.aucet AS header_aucet,
       coalesce(l.aucet, h.aucet) AS account
FROM doc_lines l JOIN doc_headers h ON h.db_id = l.db_id AND h.agenda = l.agenda AND h.id = l.refag
