WITH stripped AS (
    SELECT *, regexp_replace(file_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS name
    FROM vault_documents
    WHERE deleted = 0
),
letters AS (
    SELECT document_id, file_name, name, unnest(generate_series(1, length(name))) AS nth
    FROM stripped
),
repaired AS (
    SELECT
        document_id,
        file_name,
        string_agg(
            CASE
                WHEN nth IN (4, 11, 15, 18) AND name[nth] IN ('_', '-') THEN '.'
                WHEN nth <= 23 THEN translate(name[nth], 'TtCc０１２３４５６７８９', 'ТтСс0123456789')
                ELSE name[nth]
            END,
            '' ORDER BY nth
        ) AS repaired_name,
        '(?s)игт\.\d{6}\.\d{3}\.\d{2}\.\d{3}(и1.*\.docx|сб.*\.slddrw)' AS valid_form
    FROM letters
    GROUP BY document_id, file_name
)
SELECT
    document_id,
    file_name,
    repaired_name,
    CASE WHEN ends_with(lower(repaired_name), '.docx') THEN 'document' ELSE 'drawing' END AS kind
FROM repaired
WHERE regexp_full_match(lower(repaired_name), valid_form)
    AND NOT regexp_full_match(lower(file_name), valid_form)
