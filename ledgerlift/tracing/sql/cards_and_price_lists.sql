SELECT c.db_id, c.id AS card_id, refskceny, list.ids AS price_list, prodejc
FROM stock_cards c
LEFT JOIN card_prices p ON p.db_id = c.db_id AND p.refag = c.id
LEFT JOIN code_lists list ON list.db_id = c.db_id AND list_name = 'SkCeny' AND list.id = refskceny
WHERE vprviditelnostbi
