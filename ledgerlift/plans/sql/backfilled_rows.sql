-- The document rows that survive a backfill into empty targets.
SELECT * FROM {{backfill_rows}}
QUALIFY row_number() OVER (PARTITION BY tenant, ID ORDER BY load_rank DESC, header_id DESC) = 1
