SELECT * FROM sync_metadata WHERE table_name <> 'FA'
