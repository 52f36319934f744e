-- uses: stale_exclusion_reasons, document_projects
SELECT
    project_id,
    project_name,
    count(DISTINCT document_id) AS candidates,
    count(DISTINCT document_id) FILTER (reason = 'no_drawing') AS no_drawing,
    count(DISTINCT document_id) FILTER (reason = 'undated_drawings') AS undated_drawings,
    count(DISTINCT document_id) FILTER (reason = 'up_to_date') AS up_to_date,
    count(DISTINCT document_id) FILTER (reason = 'reported') AS stale,
    stale / nullif(stale + up_to_date, 0) AS stale_share
FROM stale_exclusion_reasons
JOIN document_projects USING (document_id)
WHERE reason IN ('no_drawing', 'undated_drawings', 'up_to_date', 'reported')
GROUP BY project_id, project_name
