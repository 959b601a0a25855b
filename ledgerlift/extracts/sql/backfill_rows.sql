-- The document rows that a backfill takes.
SELECT * FROM {{document_rows}} WHERE changed_at >= TIMESTAMP '2014-07-19 02:00:00'
