-- uses: live_documents_under, overdue_in_status
SELECT
    folders.folder_id,
    count(DISTINCT below.document_id) AS live_documents,
    count(DISTINCT report.document_id) AS overdue_documents,
    max(report.delay) AS max_delay
FROM folders
LEFT JOIN live_documents_under AS below ON below.folder_id = folders.folder_id
LEFT JOIN overdue_in_status AS report ON report.document_id = below.document_id
GROUP BY folders.folder_id
