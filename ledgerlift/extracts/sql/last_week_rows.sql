-- The document rows that a regular run takes.
SELECT * FROM {{document_rows}} WHERE slot = 0 AND changed_at >= TIMESTAMP '2025-06-24 02:00:00'
