-- uses: latest_transitions
SELECT DISTINCT * FROM latest_transitions
