-- uses: status_intervals
SELECT
    earlier.status_id AS from_status_id,
    later.status_id AS to_status_id,
    count(*) AS moves,
    count(DISTINCT earlier.document_id) AS documents,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.status_id) AS "share"
FROM status_intervals AS earlier
ASOF JOIN status_intervals AS later
    ON earlier.document_id = later.document_id AND earlier.transition_nr < later.transition_nr
GROUP BY earlier.status_id, later.status_id
