-- uses: file_name_checks, document_projects, attach_companion_latest
SELECT
    document_id,
    CASE
        WHEN deleted IS DISTINCT FROM 0 THEN 'deleted'
        WHEN stale_excluded THEN 'caret'
        WHEN NOT fits_template THEN 'off_template'
        WHEN document_id NOT IN (SELECT document_id FROM revisions WHERE rev_nr = 1)
            THEN 'no_first_revision'
        WHEN drawings IS NULL THEN 'unknown_user'
        WHEN document_id NOT IN (SELECT document_id FROM document_projects) THEN 'no_project'
        WHEN drawings = 0 THEN 'no_drawing'
        WHEN companion_ts IS NULL THEN 'undated_drawings'
        WHEN document_ts::DATE <= companion_ts::DATE THEN 'up_to_date'
        ELSE 'reported'
    END AS reason
FROM vault_documents
JOIN file_name_checks USING (document_id)
LEFT JOIN attach_companion_latest USING (document_id)
WHERE ends_with(lower(vault_documents.file_name), '.docx')
