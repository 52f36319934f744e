-- uses: level_below_anchor
SELECT DISTINCT link.folder_id, project.folder_id AS project_id, project.name AS project_name
FROM folder_closure AS link
JOIN level_below_anchor ON link.level = project_level
JOIN folders AS project ON project.folder_id = link.ancestor_id
