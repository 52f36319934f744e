-- uses: stale_companions, designated_files, document_designers
SELECT
    drawing.document_id AS drawing_id,
    drawing.file_name,
    drawing.designation,
    designer,
    drawing.last_ts AS drawing_ts,
    count(*) AS stale_documents,
    max(reported.last_ts) AS document_ts,
    max(reported.last_ts::DATE - drawing.last_ts::DATE)::INT AS lag_days
FROM designated_files AS drawing
JOIN document_designers USING (document_id)
JOIN designated_files AS reported ON reported.designation = drawing.designation
WHERE drawing.is_drawing AND reported.document_id IN (SELECT document_id FROM stale_companions)
GROUP BY ALL
