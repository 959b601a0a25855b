SELECT l.db_id, date_trunc('quarter', datum)::DATE AS quarter_start,
       coalesce(c.ids, 'CZ') AS country, dic IS NOT NULL AS has_vat_id,
       count(DISTINCT (agenda, refag)) AS document_count, count(*) AS line_count,
       coalesce(sum(kc), 0) AS amount
FROM {{uncancelled_lines}} l
LEFT JOIN partners p ON p.db_id = l.db_id AND p.id = refad
LEFT JOIN code_lists c ON c.db_id = l.db_id AND c.list_name = 'sZeme' AND c.id = refzeme
WHERE is_sale
GROUP BY ALL
