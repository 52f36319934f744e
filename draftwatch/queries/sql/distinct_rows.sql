SELECT document_id, folder_id FROM document_folders GROUP BY ALL
