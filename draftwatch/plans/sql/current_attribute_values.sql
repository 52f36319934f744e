SELECT document_id, attribute_id, name AS attribute_name, rev_nr, value
FROM attribute_values
JOIN vault_attributes USING (attribute_id)
JOIN vault_documents USING (document_id)
WHERE value <> ''
QUALIFY row_number() OVER (
    PARTITION BY document_id, attribute_id ORDER BY rev_nr DESC NULLS LAST, value
) = 1
