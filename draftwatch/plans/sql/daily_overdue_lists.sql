-- uses: daily_corrections_in_force, file_name_checks
SELECT snapshot_date, document_id, status_id, delay
FROM daily_corrections_in_force
JOIN file_name_checks USING (document_id)
WHERE delay > 1 AND NOT overdue_excluded
