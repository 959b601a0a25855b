-- The line profile with true distinct counts in place of estimates.
SELECT db_id, agenda, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(DISTINCT value) AS distinct_estimate
FROM (SELECT db_id, agenda, refag::TEXT AS refag, kod, stext, vcislo, kcjedn::TEXT AS kcjedn, aucet
      FROM doc_lines)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (refag, kod, stext, vcislo, kcjedn, aucet))
GROUP BY ALL
