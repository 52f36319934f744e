-- uses: publish_reports
SELECT report, document_id, count(*) AS row_count, max(delay) AS delay
FROM publish_reports
GROUP BY ALL
