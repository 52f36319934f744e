-- uses: overdue_in_status
SELECT * FROM overdue_in_status
