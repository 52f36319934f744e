-- uses: anchor_folder
SELECT max(level) + 1 AS project_level
FROM folder_closure
JOIN anchor_folder USING (folder_id)
