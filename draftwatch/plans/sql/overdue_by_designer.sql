-- uses: overdue_in_status
SELECT
    designer,
    count(DISTINCT document_id) AS documents,
    count(DISTINCT project_id) AS projects,
    (sum(delay) FILTER (nth = 1))::BIGINT AS total_delay,
    max(delay) AS max_delay,
    (rank() OVER (ORDER BY count(DISTINCT document_id) DESC))::INT AS place
FROM (
    SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY delay DESC) AS nth
    FROM overdue_in_status
)
GROUP BY designer
