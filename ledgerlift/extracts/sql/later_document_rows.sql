-- The document rows of the current databases one night on.
WITH doc_headers AS (FROM later_doc_headers), doc_lines AS (FROM later_doc_lines),
     partners AS (FROM later_partners), code_lists AS (FROM later_code_lists)
SELECT * FROM {{document_rows}} WHERE slot = 0
