-- uses: correction_ages
SELECT
    grace,
    count(document_id) AS report_rows,
    count(DISTINCT document_id) AS documents,
    count(DISTINCT project_id) AS projects
FROM (SELECT unnest([0, 1, 3, 7, 14, 30, 90, 365]) AS grace)
LEFT JOIN correction_ages ON delay > grace
GROUP BY grace
