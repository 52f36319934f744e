-- uses: overdue_in_status, stale_companions
SELECT
    report, DATE '2024-03-15' AS run_date, document_id, folder_id, project_id, project_name,
    status_date, file_name, designer, delay
FROM (
    SELECT 'overdue' AS report, * FROM overdue_in_status
    UNION ALL BY NAME
    SELECT 'stale' AS report, * FROM stale_companions
)
