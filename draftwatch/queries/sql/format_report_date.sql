SELECT *, strftime(ts, '%d.%m.%Y  ') AS status_date FROM transitions
