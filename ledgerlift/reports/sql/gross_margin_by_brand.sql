WITH cards AS (
    SELECT * FROM {{described_cards}} QUALIFY id = min(id) OVER (PARTITION BY db_id, ids)
)
SELECT l.db_id, znacka AS brand, kategorie AS category, count(*) AS line_count,
       count(*) - count(vnakup) AS uncosted_lines, coalesce(sum(kc), 0) AS revenue,
       coalesce(sum(round(quantity * vnakup, 4)), 0) AS cost, revenue - cost AS margin
FROM {{uncancelled_lines}} l LEFT JOIN cards c ON c.db_id = l.db_id AND c.ids = l.kod
WHERE is_sale AND kod IS NOT NULL
GROUP BY l.db_id, znacka, kategorie
