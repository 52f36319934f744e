WITH pointers (table_name, column_name, target, missing_id) AS (
    SELECT 'document_folders', 'document_id', 'document', document_id FROM document_folders
    UNION ALL SELECT 'transitions', 'document_id', 'document', document_id FROM transitions
    UNION ALL SELECT 'user_revisions', 'document_id', 'document', document_id FROM user_revisions
    UNION ALL SELECT 'revisions', 'document_id', 'document', document_id FROM revisions
    UNION ALL SELECT 'attribute_values', 'document_id', 'document', document_id
        FROM attribute_values
    UNION ALL SELECT 'document_folders', 'folder_id', 'folder', folder_id FROM document_folders
    UNION ALL SELECT 'folder_closure', 'ancestor_id', 'folder', ancestor_id FROM folder_closure
    UNION ALL SELECT 'folder_closure', 'folder_id', 'folder', folder_id FROM folder_closure
    UNION ALL SELECT 'vault_documents', 'status_id', 'status', status_id FROM vault_documents
    UNION ALL SELECT 'transitions', 'to_status_id', 'status', to_status_id FROM transitions
    UNION ALL SELECT 'revisions', 'user_id', 'user', user_id FROM revisions
    UNION ALL SELECT 'attribute_values', 'attribute_id', 'attribute', attribute_id
        FROM attribute_values
),
ids (target, missing_id) AS (
    SELECT 'document', document_id FROM vault_documents
    UNION ALL SELECT 'folder', folder_id FROM folders
    UNION ALL SELECT 'status', status_id FROM statuses
    UNION ALL SELECT 'user', user_id FROM users
    UNION ALL SELECT 'attribute', attribute_id FROM vault_attributes
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM pointers
ANTI JOIN ids USING (target, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
