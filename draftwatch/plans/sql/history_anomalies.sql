WITH distinct_rows AS (
    SELECT *, count(*) AS copies FROM transitions GROUP BY ALL
),
marked AS (
    SELECT *, count(*) OVER (PARTITION BY document_id, transition_nr) > 1 AS tied FROM distinct_rows
),
backward AS (
    SELECT document_id
    FROM transitions
    WHERE transition_nr IS NOT NULL AND ts IS NOT NULL
    GROUP BY document_id, transition_nr
    QUALIFY max(ts) < lag(max(ts)) OVER (PARTITION BY document_id ORDER BY transition_nr)
),
counted AS (
    SELECT
        document_id,
        (sum(copies) - count(*))::BIGINT AS repeated_rows,
        count(*) FILTER (transition_nr IS NULL OR ts IS NULL) AS incomplete_rows,
        count(DISTINCT transition_nr) FILTER (tied) AS tied_numbers,
        coalesce(
            max(transition_nr)::BIGINT - min(transition_nr) + 1 - count(DISTINCT transition_nr), 0
        ) AS missing_numbers,
        (SELECT count(*) FROM backward WHERE document_id = marked.document_id) AS backward_steps
    FROM marked
    GROUP BY document_id
)
SELECT *
FROM counted
WHERE repeated_rows + incomplete_rows + tied_numbers + missing_numbers + backward_steps > 0
