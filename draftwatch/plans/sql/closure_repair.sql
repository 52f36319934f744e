WITH RECURSIVE reached (ancestor_id, folder_id, hops) USING KEY (ancestor_id, folder_id) AS (
    SELECT folder_id, folder_id, 0
    FROM (
        SELECT folder_id FROM folders
        UNION SELECT folder_id FROM folder_closure
        UNION SELECT ancestor_id FROM folder_closure
    )
    UNION ALL
    SELECT reached.ancestor_id, link.folder_id, reached.hops + 1
    FROM reached
    JOIN folder_closure AS link ON link.ancestor_id = reached.folder_id
    ANTI JOIN recurring.reached AS known
        ON known.ancestor_id = reached.ancestor_id AND known.folder_id = link.folder_id
)
SELECT
    ancestor_id,
    folder_id,
    (SELECT min(level) FROM folder_closure WHERE ancestor_id = reached.ancestor_id) AS level,
    hops,
    EXISTS (
        FROM folder_closure
        WHERE ancestor_id = reached.ancestor_id AND folder_id = reached.folder_id
    ) AS "stored"
FROM reached
