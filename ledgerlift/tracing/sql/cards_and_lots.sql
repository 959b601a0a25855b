SELECT c.db_id, c.id AS card_id, ids, vcislo, datexp, stavvc
FROM stock_cards c LEFT JOIN card_lots l ON l.db_id = c.db_id AND l.refag = c.id
WHERE stavvc <> 0 AND datexp IS NOT NULL
