WITH chosen AS (SELECT * FROM {{backfilled_rows}} WHERE table_name = 'FA')
SELECT * FROM {{invoice_columns}}
