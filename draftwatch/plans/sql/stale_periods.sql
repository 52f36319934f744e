-- uses: designated_files
WITH saves AS (
    SELECT DISTINCT designation, is_document, is_drawing, ts::DATE AS saved
    FROM designated_files
    JOIN user_revisions USING (document_id)
    WHERE ts IS NOT NULL
),
behind AS (
    SELECT
        designation,
        own.saved,
        min(drawing.saved) FILTER (drawing.saved >= own.saved) AS end_date
    FROM saves AS own
    JOIN saves AS drawing USING (designation)
    WHERE own.is_document AND drawing.is_drawing
    GROUP BY designation, own.saved
    HAVING min(drawing.saved) < own.saved AND end_date IS DISTINCT FROM own.saved
)
SELECT
    designation,
    min(saved) AS start_date,
    end_date,
    (end_date - min(saved))::INT AS "days",
    count(*) AS document_days
FROM behind
GROUP BY designation, end_date
