-- uses: overdue_in_status
SELECT
    project_id,
    project_name,
    count(*) AS documents,
    count(*) FILTER (delay BETWEEN 2 AND 7) AS up_to_7,
    count(*) FILTER (delay BETWEEN 8 AND 30) AS up_to_30,
    count(*) FILTER (delay BETWEEN 31 AND 90) AS up_to_90,
    count(*) FILTER (delay > 90) AS over_90,
    max(delay) AS max_delay,
    avg(delay) AS mean_delay
FROM (
    SELECT project_id, project_name, document_id, max(delay) AS delay
    FROM overdue_in_status
    GROUP BY ALL
)
GROUP BY project_id, project_name
