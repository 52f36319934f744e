-- uses: file_name_checks
SELECT document_id, file_name
FROM vault_documents
JOIN file_name_checks USING (document_id)
WHERE deleted = 0 AND fits_template AND NOT stale_excluded
    AND document_id IN (
        SELECT document_id FROM revisions JOIN users USING (user_id) WHERE rev_nr = 1
    )
