WITH versions AS (
    SELECT document_id, attribute_id, rev_nr, min(value) AS value
    FROM attribute_values
    JOIN vault_attributes USING (attribute_id)
    JOIN vault_documents USING (document_id)
    WHERE value <> ''
    GROUP BY ALL
),
changes AS (
    SELECT
        *,
        lag(value) OVER (
            PARTITION BY document_id, attribute_id ORDER BY rev_nr NULLS FIRST
        ) AS previous_value
    FROM versions
    QUALIFY previous_value IS DISTINCT FROM value
)
SELECT
    document_id,
    attribute_id,
    (row_number() OVER in_order)::INT AS change_nr,
    rev_nr AS from_rev,
    lead(rev_nr) OVER in_order AS to_rev,
    value,
    previous_value,
    (
        SELECT min(user_id) FROM revisions
        WHERE document_id = changes.document_id AND rev_nr = changes.rev_nr
    ) AS changed_by
FROM changes
WINDOW in_order AS (PARTITION BY document_id, attribute_id ORDER BY rev_nr NULLS FIRST)
