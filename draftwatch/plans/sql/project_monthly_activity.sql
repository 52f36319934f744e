-- uses: document_projects, correction_statuses
SELECT
    project_id,
    date_trunc('month', ts)::DATE AS month_start,
    count(*) FILTER (is_save) AS revision_count,
    count(*) FILTER (NOT is_save) AS transition_count,
    count(status_id) AS correction_entries,
    count(DISTINCT document_id) AS active_documents
FROM (
    SELECT true AS is_save, * FROM user_revisions
    UNION BY NAME
    SELECT false AS is_save, * FROM transitions
)
JOIN (SELECT DISTINCT document_id, project_id FROM document_projects) USING (document_id)
LEFT JOIN correction_statuses ON status_id = to_status_id
WHERE ts IS NOT NULL
GROUP BY project_id, month_start
