WITH used AS (
    SELECT db_id, kod, count(*) AS line_count, coalesce(sum(kc), 0) AS amount
    FROM doc_lines WHERE kod IS NOT NULL GROUP BY ALL
)
SELECT u.*, min(ids) AS suggested
FROM used u
LEFT JOIN stock_cards c ON c.db_id = u.db_id
     AND translate(trim(ids, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
       = translate(trim(kod, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL
HAVING count(*) FILTER (ids = kod) = 0
