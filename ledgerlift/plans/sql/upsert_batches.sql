WITH survivors AS (
    SELECT * FROM fetched_rows
    QUALIFY row_number() OVER (PARTITION BY tenant, fetched_at, id ORDER BY row_id DESC) = 1
), chosen AS (
    SELECT * FROM survivors
    QUALIFY id IS NULL OR fetched_at = max(fetched_at) OVER (PARTITION BY tenant, id)
)
SELECT * FROM {{order_line_columns}}
