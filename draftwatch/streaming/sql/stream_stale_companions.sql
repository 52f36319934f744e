-- uses: stale_companions
SELECT * FROM stale_companions
