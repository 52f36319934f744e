SELECT
    CASE
        WHEN transition_nr IS NULL THEN 'null_number'
        WHEN ts IS NULL THEN 'null_ts'
        WHEN doc.document_id IS NULL THEN 'unknown_document'
        ELSE 'accepted'
    END AS outcome,
    date_trunc('month', ts)::DATE AS month_start,
    count(*) AS row_count,
    count(DISTINCT arrived.document_id) AS documents
FROM (SELECT DISTINCT * FROM transitions) AS arrived
LEFT JOIN vault_documents AS doc ON doc.document_id = arrived.document_id
GROUP BY outcome, month_start
