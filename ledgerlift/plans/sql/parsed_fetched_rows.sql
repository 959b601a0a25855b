-- The fetched rows with their date and number texts read.
WITH trimmed AS (
    SELECT *, regexp_replace(COLUMNS('^(datum|mnozstvi|kc)$'), '^[\s\v]+|[\s\v]+$', '', 'g')
                  AS 'bare_\1',
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number_pattern
    FROM fetched_rows
)
SELECT *,
       CASE WHEN bare_datum NOT LIKE '0000%' AND regexp_full_match(
                bare_datum, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
            THEN try_cast(bare_datum AS TIMESTAMP) END AS parsed_datum,
       CASE WHEN regexp_full_match(bare_mnozstvi, number_pattern)
                 AND isfinite(try_cast(bare_mnozstvi AS DOUBLE))
            THEN try_cast(bare_mnozstvi AS DOUBLE) END AS parsed_mnozstvi,
       CASE WHEN regexp_full_match(bare_kc, number_pattern) AND isfinite(try_cast(bare_kc AS DOUBLE))
            THEN try_cast(bare_kc AS DOUBLE) END AS parsed_kc
FROM trimmed
