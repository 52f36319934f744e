-- uses: correction_statuses
SELECT
    saved.document_id,
    saved.ts,
    moved.to_status_id AS status_id,
    moved.ts AS status_ts,
    coalesce(moved.to_status_id IN (FROM correction_statuses), false) AS in_correction
FROM (FROM user_revisions WHERE ts IS NOT NULL) AS saved
LEFT JOIN transitions AS moved ON moved.document_id = saved.document_id AND moved.ts <= saved.ts
QUALIFY row_number() OVER (
    PARTITION BY saved.document_id, saved.ts
    ORDER BY moved.ts DESC, transition_nr DESC NULLS LAST, to_status_id DESC NULLS LAST
) = 1
