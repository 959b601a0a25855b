WITH items AS (
    SELECT db_id, kod, sum(kc) AS amount FROM {{uncancelled_lines}}
    WHERE is_sale AND kod IS NOT NULL GROUP BY ALL HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(amount) OVER best AS so_far,
           sum(amount) OVER (PARTITION BY db_id) AS overall
    FROM items WINDOW best AS (PARTITION BY db_id ORDER BY amount DESC, kod)
)
SELECT db_id, kod, place, amount, so_far::DOUBLE / overall AS cumulative_share,
       CASE WHEN (so_far - amount) * 5 < overall * 4 THEN 'A'
            WHEN (so_far - amount) * 20 < overall * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
