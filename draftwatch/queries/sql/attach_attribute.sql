-- uses: document_designers
SELECT * FROM vault_documents JOIN document_designers USING (document_id)
