SELECT
    document_id,
    transition_nr,
    ts,
    (DATE '2024-03-15' - ts::DATE)::INT AS age,
    CASE WHEN age = 0 THEN 1 ELSE age END AS delay,
    strftime(ts, '%d.%m.%Y  ') AS status_date
FROM transitions
WHERE document_id IN (SELECT document_id FROM vault_documents)
