SELECT
    own.folder_id,
    concat(
        string_agg(concat(above.name, '/'), '' ORDER BY link.level, above.folder_id)
            FILTER (above.folder_id IS NOT NULL),
        own.name
    ) AS path,
    count(above.folder_id)::INT AS ancestors
FROM folders AS own
LEFT JOIN (
    SELECT folder_id, ancestor_id, min(level) AS level FROM folder_closure GROUP BY ALL
) AS link ON link.folder_id = own.folder_id AND link.level IS NOT NULL
LEFT JOIN folders AS above
    ON above.folder_id = link.ancestor_id AND above.folder_id <> own.folder_id
GROUP BY own.folder_id, own.name
