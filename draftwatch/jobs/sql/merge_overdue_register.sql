-- uses: daily_overdue_lists
SELECT
    document_id,
    min(snapshot_date) AS first_seen,
    max(snapshot_date) AS last_seen,
    count(*)::INT AS times_listed,
    arg_max(delay, snapshot_date) AS delay,
    CASE WHEN last_seen < '2024-03-15' THEN last_seen + 7 END AS resolved_on
FROM daily_overdue_lists
WHERE snapshot_date IN ('2024-03-01', '2024-03-08', '2024-03-15')
GROUP BY document_id
