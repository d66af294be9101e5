SELECT * FROM events WHERE ts::date > DATE '2024-01-29'
