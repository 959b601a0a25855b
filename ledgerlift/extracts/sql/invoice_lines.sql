WITH chosen AS (SELECT * FROM {{last_week_rows}} WHERE table_name = 'FA')
SELECT * FROM {{invoice_columns}}
