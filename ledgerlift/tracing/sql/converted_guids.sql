SELECT raw_row_id AS row_id, hex(raw_guid) AS raw_guid, GUID FROM {{raw_and_converted}}
