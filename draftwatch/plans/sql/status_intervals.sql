SELECT
    document_id,
    transition_nr,
    to_status_id AS status_id,
    ts AS start_ts,
    lead(ts) OVER (PARTITION BY document_id ORDER BY transition_nr) AS end_ts,
    (end_ts::DATE - ts::DATE)::INT AS "days"
FROM (
    FROM transitions
    WHERE transition_nr IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY document_id, transition_nr ORDER BY ts DESC, to_status_id DESC NULLS LAST
    ) = 1
)
