-- uses: stage_companion_candidates, last_activity
SELECT staged.* EXCLUDE (companion_ts), max(drawing.last_ts) AS companion_ts
FROM stage_companion_candidates AS staged
LEFT JOIN (
    SELECT lower(file_name) AS name, last_ts
    FROM vault_documents
    JOIN last_activity USING (document_id)
    WHERE deleted = 0 AND lower(file_name) LIKE '%.slddrw'
) AS drawing ON drawing.name LIKE lower(staged.companion_pattern)
GROUP BY ALL
