WITH copies AS (
    SELECT tenant, l.agenda || '-' || l.id AS line_key, l.db_id, cislo, kod, kc,
           CASE WHEN NOT isnan(mnozstvi) THEN mnozstvi END AS quantity,
           load_rank = max(load_rank) OVER (PARTITION BY tenant, l.agenda, l.id) AS wins
    FROM doc_lines l
    JOIN {{ranked_databases}} d ON d.db_id = l.db_id
    LEFT JOIN doc_headers h ON h.db_id = l.db_id AND h.agenda = l.agenda AND h.id = l.refag
)
SELECT tenant, line_key AS ID, count(*) AS database_count, max(db_id) FILTER (wins) AS winner_db_id,
       CASE WHEN count(DISTINCT [cislo]) > 1 THEN 'different_document'
            WHEN count(DISTINCT (kod, quantity, kc)) > 1 THEN 'edited' ELSE 'identical' END AS kind,
       coalesce(sum(kc) FILTER (NOT wins), 0) AS overwritten_kc
FROM copies
GROUP BY ALL
HAVING count(*) > 1
