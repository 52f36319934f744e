WITH paused AS (
    SELECT *, lag(ts) OVER (PARTITION BY document_id ORDER BY ts) + INTERVAL 30 MINUTE AS deadline
    FROM (SELECT DISTINCT * FROM user_revisions WHERE ts IS NOT NULL)
)
SELECT document_id, opening.ts AS start_ts, max(paused.ts) AS end_ts, count(*) AS saves
FROM paused
ASOF JOIN (FROM paused WHERE deadline IS NULL OR ts > deadline) AS opening USING (document_id, ts)
GROUP BY document_id, opening.ts
