SELECT tenant, sklad_zkratka AS store_code,
       CASE WHEN datexp::DATE < DATE '2025-07-01' THEN 'expired'
            WHEN datexp::DATE <= DATE '2025-07-01' + 30 THEN 'within_30'
            WHEN datexp::DATE <= DATE '2025-07-01' + 90 THEN 'within_90' ELSE 'later' END AS band,
       count(*) AS lot_count, count(DISTINCT c.id) AS card_count, sum(stavvc) AS quantity,
       sum(round(stavvc * coalesce(vnakup, 0), 4)) AS stock_value,
       min(datexp)::DATE AS earliest_expiry
FROM card_lots l JOIN {{described_cards}} c ON c.db_id = l.db_id AND c.id = l.refag
WHERE slot = 0 AND datexp IS NOT NULL AND stavvc <> 0
GROUP BY ALL
