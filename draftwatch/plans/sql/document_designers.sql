-- uses: current_attribute_values
SELECT doc.document_id, entered.value AS designer
FROM vault_documents AS doc
LEFT JOIN current_attribute_values AS entered
    ON entered.document_id = doc.document_id
    AND lower(rtrim(entered.attribute_name, ' ')) = 'п_разраб'
