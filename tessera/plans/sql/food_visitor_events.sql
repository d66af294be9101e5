SELECT event_type AS event, ts AS datetime FROM events WHERE user_id = 8 ORDER BY ts
