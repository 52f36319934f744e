-- uses: filter_stale
SELECT document_id, file_name, (DATE '2024-03-15' - companion_ts::DATE)::INT AS delay
FROM filter_stale
