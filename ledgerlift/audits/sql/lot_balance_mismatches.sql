SELECT c.db_id, c.id AS card_id, ids, stavz, count(*) AS lot_rows,
       sum(coalesce(stavvc, 0)) AS lot_total, coalesce(stavz, 0) - lot_total AS difference
FROM stock_cards c JOIN card_lots l ON l.db_id = c.db_id AND l.refag = c.id
GROUP BY c.db_id, c.id, ids, stavz
HAVING difference <> 0
