SELECT * FROM vault_documents WHERE ends_with(lower(file_name), '.docx')
