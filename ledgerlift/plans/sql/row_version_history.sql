WITH states AS (
    SELECT tenant, id, fetched_at, struct_pack(datum, kod, pozn, mnozstvi, cena, kc, vyrizeno) AS state
    FROM fetched_rows
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant, id, fetched_at ORDER BY row_id DESC) = 1
), compared AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY tenant, id ORDER BY fetched_at)
                  AS opens
    FROM states
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY tenant, id ORDER BY fetched_at))::INT AS version_no
    FROM compared
), versions AS (
    SELECT tenant, id, version_no, state, min(fetched_at) AS valid_from, count(*) AS times_fetched
    FROM numbered GROUP BY ALL
)
SELECT tenant, id, version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY tenant, id ORDER BY version_no) AS valid_to,
       times_fetched, state.*
FROM versions
