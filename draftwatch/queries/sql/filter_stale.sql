-- uses: attach_companion_latest
SELECT *
FROM attach_companion_latest
WHERE coalesce(document_ts::DATE, DATE 'infinity') > companion_ts::DATE
