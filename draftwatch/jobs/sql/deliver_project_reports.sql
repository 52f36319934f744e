-- uses: overdue_in_status, stale_companions, document_projects
SELECT
    project_id,
    project_name,
    row_number() OVER (
        PARTITION BY project_id
        ORDER BY report, delay, lower(designer) NULLS FIRST, document_id, folder_id
    ) AS row_nr,
    report, document_id, folder_id, file_name, designer, status_date, delay
FROM (
    SELECT 'overdue' AS report, * FROM overdue_in_status
    UNION ALL BY NAME
    SELECT 'stale' AS report, stale.*, project_id
    FROM stale_companions AS stale
    JOIN document_projects AS placed USING (document_id, folder_id)
    WHERE placed.project_name IS NOT DISTINCT FROM stale.project_name
)
