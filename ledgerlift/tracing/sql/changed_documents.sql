SELECT db_id, agenda, id, cislo, datcreate, datsave
FROM doc_headers
WHERE coalesce(datsave, datcreate) >= TIMESTAMP '2025-06-24 02:00:00'
