-- uses: overdue_in_status, stale_companions
SELECT
    designer,
    (row_number() OVER (PARTITION BY designer ORDER BY max(delay) DESC, document_id))::INT AS place,
    document_id,
    file_name,
    max(delay) FILTER (is_overdue) AS overdue_delay,
    max(delay) FILTER (NOT is_overdue) AS stale_delay
FROM (
    SELECT true AS is_overdue, * FROM overdue_in_status
    UNION ALL BY NAME
    SELECT false AS is_overdue, * FROM stale_companions
)
GROUP BY designer, document_id, file_name
