-- uses: file_name_checks
SELECT document_id, name_length FROM file_name_checks
