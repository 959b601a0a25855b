SELECT h.db_id, agenda, h.id, refad,
       CASE WHEN dic IS NOT NULL THEN coalesce(p.firma, p.firma2) END AS company,
       refzeme, coalesce(c.ids, 'CZ') AS country
FROM doc_headers h
LEFT JOIN partners p ON p.db_id = h.db_id AND p.id = refad
LEFT JOIN code_lists c ON c.db_id = h.db_id AND c.list_name = 'sZeme' AND c.id = refzeme
