-- uses: document_designers, status_intervals, correction_episodes
SELECT
    designer,
    count(DISTINCT document_id) AS documents,
    count(*) FILTER (episode_nr = 1) AS reworked,
    count(episode_nr) AS episodes,
    (count(DISTINCT document_id) - reworked) / count(DISTINCT document_id) AS first_pass_share,
    avg("days") FILTER ("days" >= 0) AS mean_days
FROM vault_documents
JOIN document_designers USING (document_id)
LEFT JOIN correction_episodes USING (document_id)
WHERE deleted = 0 AND document_id IN (SELECT document_id FROM status_intervals)
GROUP BY designer
