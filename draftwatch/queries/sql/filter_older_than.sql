SELECT * FROM transitions WHERE ts < TIMESTAMP '2024-03-14 00:00:00'
