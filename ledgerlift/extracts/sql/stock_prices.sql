SELECT tenant, c.ids AS IDS, ean AS EAN, nazev AS Nazev, sklad_zkratka, sklad_nazev,
       list.ids AS typ_ceny, prodejc::TEXT AS prodejni_cena, rabat::TEXT AS rabat
FROM {{described_cards}} c
LEFT JOIN card_prices p ON p.db_id = c.db_id AND p.refag = c.id
LEFT JOIN code_lists list
     ON list.db_id = c.db_id AND list.list_name = 'SkCeny' AND list.id = p.refskceny
WHERE slot = 0 AND vprviditelnostbi
