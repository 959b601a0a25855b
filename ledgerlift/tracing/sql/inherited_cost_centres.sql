SELECT l.db_id, l.agenda, l.id, l.refstr, h.refstr AS header_refstr,
       CASE WHEN l.refstr <> 0 THEN l.refstr WHEN h.refstr <> 0 THEN h.refstr END AS chosen_refstr
FROM doc_lines l JOIN doc_headers h ON h.db_id = l.db_id AND h.agenda = l.agenda AND h.id = l.refag
