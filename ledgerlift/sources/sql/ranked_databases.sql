-- The registry with each database's place in its tenant's load order.
SELECT *, (row_number() OVER (PARTITION BY tenant ORDER BY slot = 0, slot))::INT AS load_rank
FROM source_databases
