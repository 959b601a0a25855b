SELECT raw_row_id AS row_id, raw_datum, Datum FROM {{raw_and_converted}}
