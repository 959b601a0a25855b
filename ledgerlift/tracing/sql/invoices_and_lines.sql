SELECT h.db_id, h.id AS header_id, cislo, l.id AS line_id, kod, kc
FROM doc_headers h
LEFT JOIN doc_lines l ON l.db_id = h.db_id AND l.agenda = h.agenda AND l.refag = h.id
WHERE h.agenda = 'FA'
