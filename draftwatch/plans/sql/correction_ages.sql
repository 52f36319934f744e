-- The overdue report before the grace period is applied, and without designers.
-- uses: correction_statuses, file_name_checks, latest_transitions, document_projects
SELECT DISTINCT
    file_name,
    strftime(ts, '%d.%m.%Y  ') AS status_date,
    (DATE '2024-03-15' - ts::DATE)::INT AS delay,
    document_id,
    folder_id,
    project_id,
    project_name
FROM vault_documents
JOIN correction_statuses USING (status_id)
JOIN file_name_checks USING (document_id)
JOIN latest_transitions USING (document_id)
JOIN document_projects USING (document_id)
WHERE deleted = 0 AND NOT overdue_excluded
