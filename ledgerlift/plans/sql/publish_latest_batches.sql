WITH chosen AS (
    SELECT * FROM fetched_rows QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY tenant)
)
SELECT * FROM {{order_line_columns}}
