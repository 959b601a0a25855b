WITH cards AS (
    SELECT * FROM stock_cards JOIN source_databases USING (db_id)
    WHERE tenant IN (
        SELECT tenant FROM source_databases WHERE slot IN (0, 1) GROUP BY ALL HAVING count(*) = 2
    )
)
SELECT tenant, id AS card_id,
       CASE WHEN o.slot IS NULL THEN 'added' WHEN n.slot IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       CASE change_kind WHEN 'changed' THEN concat_ws(',',
           if(o.ids IS DISTINCT FROM n.ids, 'ids', NULL),
           if(o.ean IS DISTINCT FROM n.ean, 'ean', NULL),
           if(o.nazev IS DISTINCT FROM n.nazev, 'nazev', NULL),
           if(o.stavz IS DISTINCT FROM n.stavz, 'stavz', NULL),
           if(o.minlim IS DISTINCT FROM n.minlim, 'minlim', NULL),
           if(o.vnakup IS DISTINCT FROM n.vnakup, 'vnakup', NULL),
           if(o.refsklad IS DISTINCT FROM n.refsklad, 'refsklad', NULL)) END AS changed_columns,
       o.stavz AS old_stock, n.stavz AS new_stock
FROM (SELECT * FROM cards WHERE slot = 1) o
FULL JOIN (SELECT * FROM cards WHERE slot = 0) n USING (tenant, id)
WHERE change_kind <> 'changed' OR changed_columns <> ''
