WITH RECURSIVE records AS (
    SELECT tenant, db_id, id,
           nullif(translate(replace(dic, ' ', ''), 'abcdefghijklmnopqrstuvwxyz',
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS vat_id
    FROM partners JOIN source_databases USING (db_id)
), links AS (
    SELECT DISTINCT tenant, a.id AS here, b.id AS there
    FROM records a JOIN records b USING (tenant, vat_id)
), reachable AS (
    SELECT tenant, id, id AS here FROM records
    UNION
    SELECT tenant, id, there FROM reachable JOIN links USING (tenant, here)
)
SELECT tenant, db_id, id AS partner_id, group_id, group_ids,
       count(*) OVER (PARTITION BY tenant, group_id) AS group_rows
FROM records
JOIN (SELECT tenant, id, min(here) AS group_id, count(*) AS group_ids FROM reachable GROUP BY ALL)
     USING (tenant, id)
