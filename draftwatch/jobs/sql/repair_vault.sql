-- uses: findings_per_document, near_miss_names, closure_repair
WITH renamed AS (
    SELECT document_id, coalesce(repaired_name, stored.file_name) AS file_name, status_id, deleted
    FROM vault_documents AS "stored"
    LEFT JOIN near_miss_names USING (document_id)
),
repaired AS (
    WITH vault_documents AS (FROM renamed),
    folder_closure AS (SELECT ancestor_id, folder_id, level FROM closure_repair)
    FROM (
        -- again: findings_per_document
    )
)
SELECT
    report,
    document_id,
    CASE
        WHEN given.row_count IS NULL THEN 'added'
        WHEN repaired.row_count IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    coalesce(given.row_count, 0) AS rows_before,
    coalesce(repaired.row_count, 0) AS rows_after,
    given.delay AS delay_before,
    repaired.delay AS delay_after
FROM findings_per_document AS given
FULL JOIN repaired USING (report, document_id)
WHERE rows_before <> rows_after OR delay_before <> delay_after
