-- uses: file_name_checks
SELECT document_id, companion_pattern FROM file_name_checks
