-- Each live document with every folder that it lies under.
SELECT document_id, folder_id
FROM (
    SELECT document_id, folder_id FROM document_folders
    UNION
    SELECT document_id, ancestor_id FROM document_folders JOIN folder_closure USING (folder_id)
)
WHERE document_id IN (SELECT document_id FROM vault_documents WHERE deleted = 0)
