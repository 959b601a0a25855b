WITH lines AS (
    SELECT tenant, l.agenda || '-' || l.id AS ID, slot, coalesce(datsave, datcreate) AS changed_at, kc,
           (cislo, datum::DATE, kod, CASE WHEN NOT isnan(mnozstvi) THEN mnozstvi END, kc) AS content
    FROM doc_lines l
    JOIN doc_headers h ON h.db_id = l.db_id AND h.agenda = l.agenda AND h.id = l.refag
    JOIN source_databases d ON d.db_id = l.db_id
    WHERE changed_at >= TIMESTAMP '2014-07-19 02:00:00' AND (l.agenda = 'FA' OR kod IS NOT NULL)
), target AS (
    SELECT * FROM lines
    WHERE slot = 1 OR (slot = 0 AND changed_at >= TIMESTAMP '2025-06-24 02:00:00')
    QUALIFY row_number() OVER (PARTITION BY tenant, ID ORDER BY slot) = 1
)
SELECT tenant, ID,
       CASE WHEN t.slot IS NULL THEN 'missing' WHEN s.slot IS NULL THEN 'extra' ELSE 'stale' END
           AS finding,
       t.kc AS target_kc, s.kc AS source_kc
FROM target t FULL JOIN (SELECT * FROM lines WHERE slot = 0) s USING (tenant, ID)
WHERE t.content IS DISTINCT FROM s.content
