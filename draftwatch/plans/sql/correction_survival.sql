-- uses: correction_episodes
WITH timed AS (
    SELECT *, (coalesce(end_ts::DATE, DATE '2024-03-15') - start_ts::DATE)::INT AS duration
    FROM correction_episodes
),
endings AS (
    SELECT first_status_id, duration, count(*) AS ended
    FROM timed
    WHERE end_ts IS NOT NULL AND duration >= 0
    GROUP BY ALL
),
counted AS (
    SELECT first_status_id, endings.duration, count(*) AS at_risk, ended
    FROM endings
    JOIN timed USING (first_status_id)
    WHERE timed.duration >= endings.duration
    GROUP BY ALL
)
SELECT
    *,
    product(1 - ended / at_risk) OVER (PARTITION BY first_status_id ORDER BY duration) AS still_open
FROM counted
