WITH chosen AS (
    SELECT * FROM fetched_rows
    QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT * FROM {{order_line_columns}}
