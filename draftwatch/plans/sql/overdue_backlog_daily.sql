-- uses: daily_corrections_in_force
SELECT
    midnight::DATE AS backlog_date,
    count(document_id) AS in_correction,
    count(*) FILTER (delay > 1) AS overdue
FROM generate_series(DATE '2019-01-01', DATE '2024-03-15', INTERVAL 1 DAY) AS calendar (midnight)
LEFT JOIN daily_corrections_in_force ON snapshot_date = midnight::DATE
GROUP BY midnight
