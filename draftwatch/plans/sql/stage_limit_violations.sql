-- uses: document_designers, document_projects, stage_companion_candidates
SELECT
    document_id,
    field,
    max(length(value))::INT AS value_length,
    max_length,
    document_id IN (SELECT document_id FROM stage_companion_candidates) AS blocks_report
FROM (
    SELECT document_id, 'file_name' AS field, file_name AS value, 255 AS max_length
    FROM vault_documents
    UNION ALL SELECT document_id, 'project_name', project_name, 255 FROM document_projects
    UNION ALL SELECT document_id, 'designer', designer, 100 FROM document_designers
)
JOIN vault_documents USING (document_id)
WHERE deleted = 0 AND length(value) > max_length
GROUP BY document_id, field, max_length
