SELECT db_id, agenda, id, datum, datum::DATE AS day FROM doc_headers
