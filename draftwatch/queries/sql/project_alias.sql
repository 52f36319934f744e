SELECT folder_id AS project_id, name AS project_name FROM folders
