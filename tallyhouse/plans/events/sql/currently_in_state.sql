SELECT user_id, max(ts) AS latest_ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
INTERSECT
SELECT user_id, ts FROM events WHERE event_type = 'error'
