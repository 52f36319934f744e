-- uses: stage_companion_candidates
SELECT * REPLACE (NULL::TIMESTAMP AS document_ts) FROM stage_companion_candidates
