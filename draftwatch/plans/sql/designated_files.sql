-- uses: file_name_checks, last_activity
SELECT
    document_id,
    file_name,
    upper(prefix) AS designation,
    fits_template AND NOT stale_excluded AS is_document,
    lower(substr(file_name, 22)) LIKE 'сб%.slddrw' AS is_drawing,
    last_ts
FROM vault_documents
JOIN file_name_checks USING (document_id)
JOIN last_activity USING (document_id)
WHERE deleted = 0 AND regexp_matches(lower(file_name), '^игт\.\d{6}\.\d{3}\.\d{2}\.\d{3}')
