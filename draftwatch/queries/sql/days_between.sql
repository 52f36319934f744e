SELECT *, (DATE '2024-03-15' - ts::DATE)::INT AS age FROM transitions
