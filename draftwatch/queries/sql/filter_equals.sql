SELECT * FROM vault_documents WHERE deleted = 0
