-- The sorted ages whose quantiles approx_age_quantiles estimates.
-- uses: latest_transitions, document_projects
SELECT project_id, status_id, list(age ORDER BY age) AS ages
FROM (
    SELECT project_id, status_id, document_id, DATE '2024-03-15' - max(ts)::DATE AS age
    FROM vault_documents
    JOIN latest_transitions USING (document_id)
    JOIN document_projects USING (document_id)
    WHERE deleted = 0 AND ts IS NOT NULL
    GROUP BY project_id, status_id, document_id
)
GROUP BY project_id, status_id
