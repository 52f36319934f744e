-- uses: correction_ages, document_designers
SELECT file_name, status_date, delay, document_id, designer, folder_id, project_id, project_name
FROM correction_ages
JOIN document_designers USING (document_id)
WHERE delay > 1
