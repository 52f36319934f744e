SELECT document_id, transition_nr, ts, to_status_id
FROM transitions
WHERE transition_nr IS NOT NULL
QUALIFY rank() OVER (PARTITION BY document_id ORDER BY transition_nr DESC) = 1
