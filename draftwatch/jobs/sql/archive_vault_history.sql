-- uses: current_attribute_values
WITH history (table_name, document_id, ts, needed) AS (
    SELECT
        'transitions', document_id, ts,
        transition_nr = max(transition_nr) OVER (PARTITION BY document_id)
    FROM transitions
    UNION ALL
    SELECT 'user_revisions', document_id, ts, ts = max(ts) OVER (PARTITION BY document_id)
    FROM user_revisions
    UNION ALL
    SELECT
        'revisions', document_id, NULL, rev_nr IN (1, max(rev_nr) OVER (PARTITION BY document_id))
    FROM revisions
    UNION ALL
    SELECT
        'attribute_values', document_id, NULL,
        entered.value = held.value AND entered.rev_nr IS NOT DISTINCT FROM held.rev_nr
    FROM attribute_values AS entered
    LEFT JOIN current_attribute_values AS held USING (document_id, attribute_id)
)
SELECT
    table_name,
    CASE
        WHEN known.document_id IS NULL THEN 'orphan'
        WHEN deleted IS DISTINCT FROM 0 THEN 'deleted'
        WHEN needed THEN 'needed'
        WHEN ts >= TIMESTAMP '2024-01-01' THEN 'recent'
        ELSE 'old'
    END AS outcome,
    count(*) AS row_count,
    count(DISTINCT history.document_id) AS documents
FROM history
LEFT JOIN vault_documents AS known ON known.document_id = history.document_id
GROUP BY ALL
