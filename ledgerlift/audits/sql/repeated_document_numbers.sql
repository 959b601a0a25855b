SELECT db_id, agenda, cislo, count(*) AS document_count, min(id) AS first_header_id,
       max(id) AS last_header_id
FROM doc_headers
WHERE cislo IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
