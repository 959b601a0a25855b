SELECT h.db_id, date_trunc('month', datum)::DATE AS month_start,
       coalesce(label, '(jiné)') AS document_type, coalesce(relstorn, 0) <> 0 AS cancelled,
       count(DISTINCT h.id) AS document_count, count(l.id) AS line_count,
       coalesce(sum(kc), 0) AS amount
FROM doc_headers h
LEFT JOIN {{invoice_types}} USING (reltpfak)
LEFT JOIN doc_lines l ON l.db_id = h.db_id AND l.agenda = h.agenda AND l.refag = h.id
WHERE h.agenda = 'FA'
GROUP BY ALL
