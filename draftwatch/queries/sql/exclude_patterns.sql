-- uses: file_name_checks
SELECT vault_documents.*
FROM vault_documents
JOIN file_name_checks USING (document_id)
WHERE NOT overdue_excluded
