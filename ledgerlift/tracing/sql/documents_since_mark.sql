SELECT d.tenant, agenda, id, cislo, datum, last_max_date AS mark
FROM doc_headers JOIN source_databases d USING (db_id)
LEFT JOIN sync_metadata m ON m.tenant = d.tenant AND table_name = agenda
WHERE slot = 0 AND (last_max_date IS NULL OR datum >= last_max_date)
