SELECT h.db_id, h.agenda, h.id AS ID, h.refad AS ID_1, h.datum AS Datum, h.datcreate AS Datum_1,
       h.stext AS SText, h.firma AS Firma, l.id AS ID_2, l.stext AS Stext_1, l.kc AS Kc,
       l.kcjedn AS Kc_1, p.firma AS Firma_1
FROM doc_headers h
JOIN doc_lines l ON l.db_id = h.db_id AND l.agenda = h.agenda AND l.refag = h.id
LEFT JOIN partners p ON p.db_id = h.db_id AND p.id = h.refad
