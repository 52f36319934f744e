-- uses: latest_transitions
SELECT * FROM latest_transitions
