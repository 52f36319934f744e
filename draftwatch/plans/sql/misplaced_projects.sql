-- uses: document_projects, anchor_folder
SELECT
    project_id,
    project_name,
    project.deleted IS DISTINCT FROM 0 AS is_deleted,
    project_id
        NOT IN (SELECT folder_id FROM folder_closure WHERE ancestor_id IN (FROM anchor_folder))
        AS outside_anchor,
    count(DISTINCT document_id) FILTER (doc.deleted = 0) AS live_documents
FROM document_projects
JOIN vault_documents AS doc USING (document_id)
JOIN folders AS project ON project.folder_id = project_id
GROUP BY project_id, project_name, is_deleted, outside_anchor
HAVING is_deleted OR outside_anchor
