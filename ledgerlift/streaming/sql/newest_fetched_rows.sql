-- The state of every key: its row from the latest batch.
SELECT * FROM {{parsed_fetched_rows}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY fetched_at DESC, row_id DESC) = 1
