SELECT document_id, max(ts) AS last_ts, (DATE '2024-03-15' - max(ts)::DATE)::INT AS idle_days
FROM vault_documents
LEFT JOIN user_revisions USING (document_id)
GROUP BY document_id
