SELECT tenant, refskceny, price_list, count(*) AS price_count, count(DISTINCT refag) AS card_count,
       count(*) FILTER (prodejc < vnakup) AS below_cost, min(margin) AS min_margin,
       median(margin) AS median_margin, max(margin) AS max_margin
FROM (
    SELECT tenant, p.*, vnakup, list.ids AS price_list, (prodejc - vnakup)::DOUBLE / prodejc AS margin
    FROM card_prices p
    JOIN {{described_cards}} c ON c.db_id = p.db_id AND c.id = p.refag
    LEFT JOIN code_lists list
         ON list.db_id = p.db_id AND list.list_name = 'SkCeny' AND list.id = refskceny
    WHERE slot = 0 AND prodejc > 0 AND vprviditelnostbi AND vnakup IS NOT NULL
)
GROUP BY ALL
