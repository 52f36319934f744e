-- uses: status_intervals
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY transition_nr)::INT AS step_nr
    FROM status_intervals
    WHERE document_id IN (SELECT document_id FROM vault_documents WHERE deleted = 0)
),
routes AS (
    SELECT document_id, min(document_id) OVER (PARTITION BY route) AS route_id, len(route) AS size
    FROM (SELECT document_id, list(status_id ORDER BY step_nr) AS route FROM steps GROUP BY ALL)
)
SELECT
    route_id,
    step_nr,
    status_id,
    size::INT AS route_steps,
    count(*) AS documents,
    avg("days") FILTER ("days" >= 0) AS mean_days
FROM steps
JOIN routes USING (document_id)
GROUP BY ALL
