SELECT * REPLACE (db_id::TEXT AS db_id, ID::TEXT AS ID, ID_1::TEXT AS ID_1, ID_2::TEXT AS ID_2,
                  Kc::DOUBLE AS Kc, Kc_1::DOUBLE AS Kc_1)
FROM {{wide_lines}}
