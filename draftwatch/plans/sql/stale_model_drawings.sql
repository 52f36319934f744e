-- uses: designated_files
WITH modelled AS (
    SELECT designation, count(*) AS models, max(last_ts) AS model_ts
    FROM designated_files
    WHERE regexp_full_match(lower(file_name), '[^^]*\.(sldprt|sldasm)')
    GROUP BY designation
),
drawn AS (
    SELECT designation, count(*) AS drawings, max(last_ts) AS drawing_ts
    FROM designated_files
    WHERE ends_with(lower(file_name), '.slddrw')
    GROUP BY designation
)
SELECT
    designation, models, drawings, model_ts, drawing_ts,
    (DATE '2024-03-15' - drawing_ts::DATE)::INT AS delay
FROM modelled
JOIN drawn USING (designation)
WHERE coalesce(model_ts::DATE, DATE 'infinity') > drawing_ts::DATE
