SELECT status_id
FROM statuses
WHERE enabled = 1 AND contains(lower(name), 'корректировка')
