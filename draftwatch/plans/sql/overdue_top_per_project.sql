-- uses: overdue_in_status
SELECT
    project_id,
    project_name,
    (row_number() OVER (PARTITION BY project_id ORDER BY delay DESC, document_id))::INT AS place,
    document_id,
    file_name,
    designer,
    delay
FROM (
    SELECT project_id, project_name, document_id, file_name, designer, max(delay) AS delay
    FROM overdue_in_status
    GROUP BY ALL
)
QUALIFY place <= 10
