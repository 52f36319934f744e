-- Each day on which a live document's highest-numbered stay so far was a correction.
-- uses: status_intervals, correction_statuses
WITH spans AS (
    SELECT
        document_id,
        status_id,
        start_ts::DATE AS began,
        min(start_ts::DATE) OVER (
            PARTITION BY document_id ORDER BY transition_nr
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS overtaken
    FROM status_intervals
    WHERE document_id IN (SELECT document_id FROM vault_documents WHERE deleted = 0)
)
SELECT began + delay::INT AS snapshot_date, document_id, status_id, delay::INT AS delay
FROM (
    SELECT *, unnest(range(least(overtaken, DATE '2024-03-16') - began)) AS delay
    FROM spans
    JOIN correction_statuses USING (status_id)
)
