SELECT db_id, id, reltpfak, coalesce(label, '(jiné)') AS label
FROM doc_headers LEFT JOIN {{invoice_types}} USING (reltpfak)
WHERE agenda = 'FA'
