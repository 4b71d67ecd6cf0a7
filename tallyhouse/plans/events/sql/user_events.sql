-- The complete events, numbered in each user's order.
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS step
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
