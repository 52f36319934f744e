-- uses: correction_statuses, exclude_patterns, latest_transitions, document_designers
SELECT document_id, file_name, (DATE '2024-03-15' - min(ts)::DATE)::INT AS delay, designer
FROM exclude_patterns
JOIN correction_statuses USING (status_id)
JOIN latest_transitions USING (document_id)
JOIN document_designers USING (document_id)
WHERE deleted = 0
GROUP BY document_id, file_name, designer
HAVING delay > 1
