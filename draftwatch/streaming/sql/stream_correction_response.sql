-- uses: correction_statuses
SELECT
    entry.document_id,
    entry.ts AS entry_ts,
    min(saved.ts) AS first_revision_ts,
    count(saved.ts) > 0 AS answered
FROM transitions AS entry
JOIN correction_statuses ON status_id = entry.to_status_id
LEFT JOIN user_revisions AS saved
    ON saved.document_id = entry.document_id
    AND saved.ts BETWEEN entry.ts AND entry.ts + INTERVAL 168 HOUR
WHERE entry.ts IS NOT NULL
GROUP BY entry.document_id, entry.ts
