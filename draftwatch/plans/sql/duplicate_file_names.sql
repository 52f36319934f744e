-- uses: last_activity
SELECT
    document_id,
    name_key,
    count(*) OVER (PARTITION BY name_key) AS copies,
    first(document_id) OVER (PARTITION BY name_key ORDER BY last_ts DESC NULLS LAST, document_id)
        AS newest_id
FROM (SELECT *, rtrim(lower(file_name), ' ') AS name_key FROM vault_documents WHERE deleted = 0)
JOIN last_activity USING (document_id)
WHERE name_key <> ''
QUALIFY copies > 1
