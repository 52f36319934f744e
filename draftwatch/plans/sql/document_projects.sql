-- uses: level_below_anchor
SELECT DISTINCT
    placed.document_id,
    placed.folder_id,
    project.folder_id AS project_id,
    project.name AS project_name
FROM document_folders AS placed
JOIN folder_closure AS link ON link.folder_id = placed.folder_id
JOIN level_below_anchor ON link.level = project_level
JOIN folders AS project ON project.folder_id = link.ancestor_id
WHERE placed.document_id IN (SELECT document_id FROM vault_documents)
