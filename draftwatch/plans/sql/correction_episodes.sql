-- uses: status_intervals, correction_statuses
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY transition_nr) AS nth
    FROM status_intervals
),
runs AS (
    SELECT *, nth - row_number() OVER (PARTITION BY document_id ORDER BY nth) AS run
    FROM numbered
    JOIN correction_statuses USING (status_id)
)
SELECT
    document_id,
    (row_number() OVER (PARTITION BY document_id ORDER BY run))::INT AS episode_nr,
    first(status_id ORDER BY nth) AS first_status_id,
    first(start_ts ORDER BY nth) AS start_ts,
    last(end_ts ORDER BY nth) AS end_ts,
    count(*) AS stays,
    CASE WHEN count(runs.days) = count(*) THEN sum(runs.days)::INT END AS "days"
FROM runs
GROUP BY document_id, run
