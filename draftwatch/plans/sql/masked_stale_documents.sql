-- uses: attach_companion_latest, designated_files, document_projects
SELECT
    own.document_id,
    home.project_id,
    own.file_name,
    own.document_ts,
    max(drawing.last_ts) AS own_drawing_ts,
    own.companion_ts
FROM attach_companion_latest AS own
JOIN document_projects AS home ON home.document_id = own.document_id
JOIN designated_files AS drawing ON drawing.designation = own.designation AND drawing.is_drawing
JOIN document_projects AS placed
    ON placed.document_id = drawing.document_id AND placed.project_id = home.project_id
WHERE own.document_ts::DATE <= own.companion_ts::DATE
GROUP BY ALL
HAVING own.document_ts::DATE > own_drawing_ts::DATE
