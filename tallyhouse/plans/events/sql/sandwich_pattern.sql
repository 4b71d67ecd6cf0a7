SELECT user_id, event_id, ts, event_type AS outer_type, lead(event_type) OVER steps AS middle_type
FROM {{user_events}}
WINDOW steps AS (PARTITION BY user_id ORDER BY step)
QUALIFY middle_type <> outer_type AND lead(event_type, 2) OVER steps = outer_type
