-- uses: file_name_checks
SELECT document_id, prefix FROM file_name_checks
