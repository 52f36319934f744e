-- uses: latest_transitions, correction_statuses
SELECT
    document_id,
    status_id,
    transition_nr,
    max(to_status_id) AS history_status_id,
    coalesce(status_id IN (FROM correction_statuses), false) AS in_correction
FROM vault_documents
JOIN latest_transitions USING (document_id)
WHERE deleted = 0
GROUP BY document_id, status_id, transition_nr
HAVING count(*) FILTER (to_status_id = status_id) = 0
