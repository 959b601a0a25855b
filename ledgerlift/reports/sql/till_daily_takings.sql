SELECT l.db_id, datum::DATE AS sale_date, refkasa, relforuh, t.ids AS till_code,
       p.ids AS payment_code, count(DISTINCT refag) AS receipts, count(*) AS line_count,
       coalesce(sum(kc), 0) AS amount,
       coalesce(sum(kc), 0)::DOUBLE / count(DISTINCT refag) AS average_receipt
FROM {{uncancelled_lines}} l
LEFT JOIN code_lists t ON t.db_id = l.db_id AND t.list_name = 'Kasa' AND t.id = refkasa
LEFT JOIN code_lists p ON p.db_id = l.db_id AND p.list_name = 'sFormUh' AND p.id = relforuh
WHERE agenda = 'PH' AND kod IS NOT NULL
GROUP BY ALL
