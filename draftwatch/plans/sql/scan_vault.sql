SELECT 'vault_documents' AS table_name, count(*) AS row_count FROM vault_documents
UNION ALL SELECT 'folders', count(*) FROM folders
UNION ALL SELECT 'folder_closure', count(*) FROM folder_closure
UNION ALL SELECT 'document_folders', count(*) FROM document_folders
UNION ALL SELECT 'statuses', count(*) FROM statuses
UNION ALL SELECT 'transitions', count(*) FROM transitions
UNION ALL SELECT 'user_revisions', count(*) FROM user_revisions
UNION ALL SELECT 'revisions', count(*) FROM revisions
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'vault_attributes', count(*) FROM vault_attributes
UNION ALL SELECT 'attribute_values', count(*) FROM attribute_values
