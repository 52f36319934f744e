-- uses: overdue_in_status, last_activity
SELECT document_id, file_name, max(delay) AS delay, last_ts, designer
FROM overdue_in_status
JOIN last_activity USING (document_id)
GROUP BY document_id, file_name, last_ts, designer
HAVING count(*) FILTER (idle_days <= overdue_in_status.delay) = 0
