-- uses: designated_files
SELECT
    designation,
    count(*) AS files,
    count(*) FILTER (is_document) AS template_documents,
    count(*) FILTER (is_drawing) AS drawings,
    CASE
        WHEN bool_or(is_document) THEN if(bool_or(is_drawing), 'paired', 'no_drawing')
        ELSE if(bool_or(is_drawing), 'no_document', 'neither')
    END AS state,
    max(last_ts) AS last_ts
FROM designated_files
GROUP BY designation
