-- All lags, from which the quantiles are estimated.
SELECT tenant, agenda,
       list_sort(list(date_diff('microsecond', datum, coalesce(datsave, datcreate)) / 86400e6))
           AS lags
FROM doc_headers JOIN source_databases USING (db_id)
WHERE datum IS NOT NULL AND coalesce(datsave, datcreate) IS NOT NULL
GROUP BY ALL
