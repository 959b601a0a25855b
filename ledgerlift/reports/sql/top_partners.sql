WITH sales AS (
    SELECT db_id, refad, count(DISTINCT (agenda, refag)) AS document_count,
           coalesce(sum(kc), 0) AS amount, sum(sum(kc)) OVER (PARTITION BY db_id) AS overall
    FROM {{uncancelled_lines}} WHERE is_sale GROUP BY db_id, refad
)
SELECT s.db_id, (row_number() OVER (PARTITION BY s.db_id ORDER BY amount DESC, refad))::INT AS place,
       refad, CASE WHEN dic IS NOT NULL THEN coalesce(firma, firma2) END AS company,
       document_count, amount, amount::DOUBLE / nullif(overall, 0) AS share
FROM sales s LEFT JOIN partners p ON p.db_id = s.db_id AND p.id = refad
WHERE refad IS NOT NULL
QUALIFY place <= 10
