WITH chosen AS (SELECT * FROM fetched_rows)
SELECT * FROM {{order_line_columns}}
