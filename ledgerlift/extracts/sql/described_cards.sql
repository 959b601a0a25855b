-- Every stock card with its store, its attributes and, if that is registered, its database.
WITH attribute AS (SELECT * FROM code_lists WHERE list_name = 'sVPULpol')
SELECT c.*, d.tenant, d.slot, store.ids AS sklad_zkratka, store.stext AS sklad_nazev,
       (SELECT stext FROM attribute a WHERE a.db_id = c.db_id AND a.id = refvprzastyp) AS typ,
       (SELECT stext FROM attribute a WHERE a.db_id = c.db_id AND a.id = refvprzasznacka) AS znacka,
       (SELECT stext FROM attribute a WHERE a.db_id = c.db_id AND a.id = refvprzaskategor)
           AS kategorie,
       (SELECT stext FROM attribute a WHERE a.db_id = c.db_id AND a.id = refvprzasdruh) AS druh,
       (SELECT stext FROM attribute a WHERE a.db_id = c.db_id AND a.id = refvprdistbal)
           AS velikost_baleni
FROM stock_cards c
LEFT JOIN source_databases d ON d.db_id = c.db_id
LEFT JOIN code_lists store
     ON store.db_id = c.db_id AND store.list_name = 'sSklad' AND store.id = c.refsklad
