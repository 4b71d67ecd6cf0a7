SELECT run_length, count(*) AS streaks FROM {{status_islands}} WHERE event_type = 'purchase' GROUP BY ALL
