SELECT folder_id, defect
FROM (
    SELECT folder_id, 'no_self_row' AS defect
    FROM folders
    WHERE folder_id NOT IN (SELECT folder_id FROM folder_closure WHERE ancestor_id = folder_id)
    UNION
    SELECT folder_id, 'repeated_ancestor'
    FROM folder_closure
    GROUP BY folder_id, ancestor_id
    HAVING count(*) > 1
    UNION
    SELECT folder_id, 'null_level' FROM folder_closure WHERE level IS NULL
    UNION
    SELECT folder_id, 'rival_ancestors'
    FROM folder_closure
    WHERE level IS NOT NULL
    GROUP BY folder_id, level
    HAVING count(DISTINCT ancestor_id) > 1
    UNION
    SELECT folder_id, 'level_gap'
    FROM (
        SELECT folder_id, level - 1 FROM folder_closure WHERE level > 0
        EXCEPT
        SELECT folder_id, level FROM folder_closure
    )
)
JOIN folders USING (folder_id)
