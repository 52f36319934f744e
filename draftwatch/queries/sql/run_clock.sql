SELECT *, TIMESTAMP '2024-03-15 00:30:00' AS as_of FROM transitions WHERE ts > as_of
