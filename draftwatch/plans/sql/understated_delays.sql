-- uses: correction_statuses, exclude_patterns, correction_episodes, status_intervals
SELECT
    document_id,
    file_name,
    (DATE '2024-03-15' - stay.start_ts::DATE)::INT AS shown_delay,
    (DATE '2024-03-15' - episode.start_ts::DATE)::INT AS true_delay
FROM exclude_patterns
JOIN correction_statuses USING (status_id)
JOIN correction_episodes AS episode USING (document_id)
JOIN status_intervals AS stay USING (document_id)
WHERE deleted = 0 AND episode.end_ts IS NULL AND stay.end_ts IS NULL
    AND true_delay > shown_delay AND true_delay > 1
