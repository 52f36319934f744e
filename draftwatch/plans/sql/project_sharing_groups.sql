-- uses: document_projects
WITH RECURSIVE members AS (
    SELECT DISTINCT document_id, project_id
    FROM document_projects
    JOIN vault_documents USING (document_id)
    WHERE deleted = 0
),
links AS (
    SELECT DISTINCT own.project_id AS near, other.project_id AS far
    FROM members AS own
    JOIN members AS other USING (document_id)
),
reached (project_id, other_id) AS (
    SELECT near, far FROM links
    UNION
    SELECT project_id, far FROM reached JOIN links ON near = other_id
),
labelled AS (
    SELECT project_id, min(other_id) AS group_id, count(*) AS group_projects
    FROM reached
    GROUP BY project_id
),
sizes AS (
    SELECT group_id, count(DISTINCT document_id) AS group_documents
    FROM labelled
    JOIN members USING (project_id)
    GROUP BY group_id
)
SELECT project_id, group_id, group_projects, group_documents
FROM labelled
JOIN sizes USING (group_id)
