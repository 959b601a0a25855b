WITH links AS (
    SELECT db_id, 'doc_headers' AS table_name, NULL AS agenda, column_name, value
    FROM doc_headers
    UNPIVOT (value FOR column_name IN (refcin, refstr, refad, relforuh, refkasa, refsklad))
    UNION ALL
    SELECT db_id, 'doc_lines', agenda, column_name, value
    FROM doc_lines UNPIVOT (value FOR column_name IN (refag, refcin, refstr))
    UNION ALL
    SELECT db_id, 'partners', NULL, 'refzeme', refzeme FROM partners
    UNION ALL
    SELECT db_id, 'stock_cards', NULL, column_name, value
    FROM stock_cards
    UNPIVOT (value FOR column_name IN (refsklad, refvprzastyp, refvprzasznacka, refvprzaskategor,
                                       refvprzasdruh, refvprdistbal))
    UNION ALL
    SELECT db_id, 'card_prices', NULL, column_name, value
    FROM card_prices UNPIVOT (value FOR column_name IN (refag, refskceny))
    UNION ALL
    SELECT db_id, 'card_lots', NULL, 'refag', refag FROM card_lots
), known AS (
    SELECT db_id, list_name AS parent, id FROM code_lists
    UNION ALL SELECT db_id, agenda, id FROM doc_headers
    UNION ALL SELECT db_id, 'AD', id FROM partners
    UNION ALL SELECT db_id, 'SKz', id FROM stock_cards
)
SELECT l.db_id, table_name, column_name, count(*) AS set_rows,
       count(*) FILTER (id IS NULL) AS dangling_rows,
       count(DISTINCT value) FILTER (id IS NULL) AS dangling_ids
FROM links l
LEFT JOIN known k ON k.db_id = l.db_id AND k.id = value AND parent = CASE column_name
    WHEN 'refcin' THEN 'sCin' WHEN 'refstr' THEN 'sStr' WHEN 'refad' THEN 'AD'
    WHEN 'relforuh' THEN 'sFormUh' WHEN 'refkasa' THEN 'Kasa' WHEN 'refsklad' THEN 'sSklad'
    WHEN 'refzeme' THEN 'sZeme' WHEN 'refskceny' THEN 'SkCeny'
    WHEN 'refag' THEN coalesce(agenda, 'SKz') ELSE 'sVPULpol' END
WHERE value <> 0
GROUP BY ALL
