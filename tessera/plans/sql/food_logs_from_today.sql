SELECT * FROM events WHERE ts >= TIMESTAMP '2024-01-29 00:00:00'
