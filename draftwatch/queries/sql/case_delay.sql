-- uses: days_between
SELECT *, CASE WHEN age = 0 THEN 1 ELSE age END AS delay FROM days_between
