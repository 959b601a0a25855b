SELECT tenant, h.id::TEXT AS ID, cislo AS Cislo, datum AS Datum,
       strftime(datsave, '%Y-%m-%d %H:%M:%S') AS DatSave, l.id::TEXT AS ID_1, kod AS Kod,
       CASE WHEN NOT isnan(mnozstvi) THEN mnozstvi END AS Pocet, kcjedn::DOUBLE AS Cena,
       sleva::TEXT AS Sleva, dic AS DIC
FROM doc_headers h
JOIN source_databases d ON d.db_id = h.db_id AND slot = 0
LEFT JOIN doc_lines l ON l.db_id = h.db_id AND l.agenda = h.agenda AND l.refag = h.id
LEFT JOIN partners p ON p.db_id = h.db_id AND p.id = h.refad
WHERE h.agenda = 'FA' AND coalesce(h.datsave, datcreate) >= TIMESTAMP '2025-06-17 02:00:00'
