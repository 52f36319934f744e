SELECT DISTINCT vault_documents.*
FROM vault_documents
JOIN revisions USING (document_id)
JOIN users USING (user_id)
WHERE rev_nr = 1
