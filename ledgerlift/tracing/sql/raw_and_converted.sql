-- Every fetched row beside its conversion, with the raw columns prefixed.
SELECT COLUMNS(f.*) AS 'raw_\0', c.*
FROM fetched_rows f
JOIN (SELECT DISTINCT * FROM {{conform_fetched_rows}}) c ON c.row_id = f.row_id::TEXT
