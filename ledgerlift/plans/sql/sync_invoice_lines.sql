WITH chosen AS (
    SELECT * FROM {{last_week_rows}} WHERE table_name = 'FA'
    QUALIFY row_number() OVER (PARTITION BY tenant, ID ORDER BY header_id DESC) = 1
)
SELECT * FROM {{invoice_columns}}
