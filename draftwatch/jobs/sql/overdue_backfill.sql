-- uses: daily_overdue_lists
SELECT *
FROM daily_overdue_lists
WHERE snapshot_date = last_day(snapshot_date)
    AND snapshot_date BETWEEN '2019-01-31' AND '2024-02-29'
