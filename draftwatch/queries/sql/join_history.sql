SELECT * FROM transitions JOIN vault_documents USING (document_id)
