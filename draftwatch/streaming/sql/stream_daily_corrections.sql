-- uses: correction_statuses, document_projects
SELECT
    project_id,
    ts::DATE AS entry_date,
    count(*) AS entries,
    count(DISTINCT document_id) AS documents
FROM (SELECT DISTINCT * FROM transitions WHERE ts IS NOT NULL)
JOIN correction_statuses ON status_id = to_status_id
JOIN (SELECT DISTINCT document_id, project_id FROM document_projects) USING (document_id)
GROUP BY project_id, entry_date
