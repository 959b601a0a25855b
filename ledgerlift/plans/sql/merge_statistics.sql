WITH batches AS (
    SELECT tenant, fetched_at, count(*) AS staged,
           count(DISTINCT id) FILTER (NOT seen) + max((id IS NULL)::INT) AS inserted,
           count(DISTINCT id) FILTER (seen) AS updated
    FROM (
        SELECT *, fetched_at > min(fetched_at) OVER (PARTITION BY tenant, id) AS seen
        FROM fetched_rows
    )
    GROUP BY ALL
)
SELECT *, staged - inserted - updated AS dropped,
       (sum(inserted) OVER (PARTITION BY tenant ORDER BY fetched_at))::BIGINT AS target_rows
FROM batches
