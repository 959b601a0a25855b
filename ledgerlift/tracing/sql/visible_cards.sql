SELECT db_id, id, ids, nazev FROM stock_cards WHERE vprviditelnostbi
