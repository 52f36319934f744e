-- uses: companion_candidates, designated_files
SELECT
    own.designation,
    own.document_id,
    own.file_name,
    own.last_ts AS document_ts,
    count(drawing.document_id) AS drawings,
    max(drawing.last_ts) AS companion_ts
FROM designated_files AS own
LEFT JOIN designated_files AS drawing
    ON drawing.designation = own.designation AND drawing.is_drawing
WHERE own.document_id IN (SELECT document_id FROM companion_candidates)
GROUP BY ALL
