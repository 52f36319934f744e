-- uses: sort_delay, document_projects, document_designers
SELECT DISTINCT document_id, folder_id, file_name, project_name, designer, delay
FROM sort_delay
JOIN document_projects USING (document_id)
JOIN document_designers USING (document_id)
