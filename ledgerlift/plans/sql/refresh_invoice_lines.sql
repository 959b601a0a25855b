WITH chosen AS (SELECT * FROM {{backfill_rows}} WHERE table_name = 'FA' AND slot = 0)
SELECT * FROM {{invoice_columns}}
