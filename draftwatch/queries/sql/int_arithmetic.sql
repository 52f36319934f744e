-- uses: days_between
SELECT *, age - 1 AS beyond_grace FROM days_between
