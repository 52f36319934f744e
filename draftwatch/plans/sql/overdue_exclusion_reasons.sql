-- uses: correction_statuses, file_name_checks, latest_transitions, document_projects
SELECT
    document_id,
    CASE
        WHEN deleted IS DISTINCT FROM 0 THEN 'deleted'
        WHEN status_id IS NULL OR status_id NOT IN (FROM correction_statuses) THEN 'other_status'
        WHEN overdue_excluded THEN 'excluded_name'
        WHEN document_id NOT IN (SELECT document_id FROM latest_transitions) THEN 'no_history'
        WHEN document_id NOT IN (SELECT document_id FROM latest_transitions WHERE ts IS NOT NULL)
            THEN 'undated'
        WHEN document_id NOT IN (SELECT document_id FROM latest_transitions WHERE ts < '2024-03-14')
            THEN 'within_grace'
        WHEN document_id NOT IN (SELECT document_id FROM document_projects) THEN 'no_project'
        ELSE 'reported'
    END AS reason
FROM vault_documents
JOIN file_name_checks USING (document_id)
