-- uses: status_intervals
SELECT
    status_id,
    name AS status_name,
    count(*) FILTER ("days" >= 0) AS closed_stays,
    count(*) FILTER ("days" IS NULL) AS open_stays,
    count(*) FILTER ("days" < 0) AS backward_stays,
    avg("days") FILTER ("days" >= 0) AS mean_days,
    list_sort(list("days") FILTER ("days" >= 0))[(closed_stays + 1) // 2] AS median_days,
    list_sort(list("days") FILTER ("days" >= 0))[(closed_stays * 9 + 9) // 10] AS p90_days
FROM status_intervals
LEFT JOIN statuses USING (status_id)
GROUP BY status_id, name
