SELECT raw_row_id AS row_id, raw_sleva, raw_relstorn, raw_vyrizeno, raw_datdod, raw_datsave,
       Sleva, RelStorn, Vyrizeno, DatDod, DatSave
FROM {{raw_and_converted}}
