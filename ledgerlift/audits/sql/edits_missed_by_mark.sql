SELECT d.tenant, h.agenda, h.id AS header_id, cislo, datum,
       coalesce(datsave, datcreate) AS changed_at, last_max_date AS mark,
       count(l.id) AS line_count, coalesce(sum(kc), 0) AS amount
FROM doc_headers h
JOIN source_databases d ON d.db_id = h.db_id AND slot = 0
JOIN sync_metadata m ON m.tenant = d.tenant AND m.table_name = h.agenda
LEFT JOIN doc_lines l ON l.db_id = h.db_id AND l.agenda = h.agenda AND l.refag = h.id
WHERE changed_at > last_sync_timestamp AND mark IS NOT NULL AND (datum IS NULL OR datum < mark)
GROUP BY ALL
