SELECT pattern, document_id AS drawing_id, file_name AS drawing_name, source_documents
FROM (
    SELECT lower(substr(file_name, 1, 21) || 'СБ%.slddrw') AS pattern, count(*) AS source_documents
    FROM vault_documents
    WHERE deleted = 0 AND ends_with(lower(file_name), '.docx')
    GROUP BY pattern
)
JOIN (SELECT *, lower(file_name) AS name FROM vault_documents WHERE deleted = 0)
    ON name LIKE pattern
