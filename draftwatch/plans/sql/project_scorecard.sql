-- uses: document_projects, correction_statuses, overdue_in_status, stale_companions
SELECT
    project_id,
    project_name,
    count(*) AS documents,
    count(*) FILTER (is_correcting) AS in_correction,
    count(*) FILTER (is_overdue) AS overdue,
    count(*) FILTER (is_stale) AS stale,
    count(*) FILTER (is_overdue OR is_stale) AS flagged,
    count(*) FILTER (is_overdue OR is_stale) / count(*) AS flagged_share
FROM (
    SELECT DISTINCT
        project_id,
        project_name,
        document_id,
        status_id IN (FROM correction_statuses) AS is_correcting,
        document_id IN (SELECT document_id FROM overdue_in_status) AS is_overdue,
        document_id IN (SELECT document_id FROM stale_companions) AS is_stale
    FROM document_projects
    JOIN vault_documents USING (document_id)
    WHERE deleted = 0
)
GROUP BY project_id, project_name
