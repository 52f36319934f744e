SELECT
    document_id,
    coalesce(regexp_matches(lower(file_name), '\^игт\.|^элемент|^sheet|\^копия'), true)
        AS overdue_excluded,
    coalesce(contains(file_name, '^'), true) AS stale_excluded,
    coalesce(
        regexp_full_match(lower(file_name), '(?s)игт\.\d{6}\.\d{3}\.\d{2}\.\d{3}и1.*\.docx'),
        false
    ) AS fits_template,
    length(rtrim(file_name, ' '))::INT AS name_length,
    substr(file_name, 1, 21) AS prefix,
    coalesce(substr(file_name, 1, 21), '') || 'СБ%.slddrw' AS companion_pattern
FROM vault_documents
