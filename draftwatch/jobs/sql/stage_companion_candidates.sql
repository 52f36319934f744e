-- uses: companion_candidates, document_projects, document_designers
-- uses: last_activity, file_name_checks
SELECT DISTINCT
    document_id,
    folder_id,
    file_name,
    project_name,
    last_ts AS document_ts,
    designer,
    companion_pattern,
    NULL::TIMESTAMP AS companion_ts
FROM companion_candidates
JOIN document_projects USING (document_id)
JOIN document_designers USING (document_id)
JOIN last_activity USING (document_id)
JOIN file_name_checks USING (document_id)
