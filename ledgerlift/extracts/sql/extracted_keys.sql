-- One row per row of any built-in extract, with the columns that can serve as its key.
SELECT db_id, table_name, changed_at, Datum, ID, Kod, NULL AS IDS, NULL AS EAN FROM {{document_rows}}
UNION ALL
SELECT db_id, table_name, TIMESTAMP 'infinity', NULL, NULL, NULL, ids, ean
FROM (
    SELECT *, unnest(['SKz', 'SKzExtended']) AS table_name FROM stock_cards
    UNION ALL
    SELECT c.*, 'SKzCeny'
    FROM stock_cards c LEFT JOIN card_prices p ON p.db_id = c.db_id AND p.refag = c.id
    WHERE vprviditelnostbi
    UNION ALL
    SELECT c.*, 'SKzSarze'
    FROM stock_cards c JOIN card_lots l ON l.db_id = c.db_id AND l.refag = c.id
    WHERE stavvc <> 0 AND datexp IS NOT NULL
)
