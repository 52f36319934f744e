WITH saves AS (
    SELECT ts::DATE AS saved, document_id, count(*) AS times
    FROM user_revisions
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    activity_date,
    sum(times) FILTER (saved = activity_date) AS revision_rows,
    count(*) FILTER (saved = activity_date) AS active_1d,
    count(DISTINCT document_id) AS active_30d
FROM (SELECT DISTINCT saved AS activity_date FROM saves)
JOIN saves ON saved BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
