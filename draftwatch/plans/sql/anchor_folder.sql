SELECT folder_id
FROM folders
WHERE deleted = 0 AND lower(name) = 'проекты'
