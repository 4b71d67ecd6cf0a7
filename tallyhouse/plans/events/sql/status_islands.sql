-- All rows of a run have the same number of rows of other types before them.
SELECT user_id, rank() OVER (PARTITION BY user_id ORDER BY min(step)) AS run_no, event_type,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS run_length
FROM (
    SELECT *, step - rank() OVER (PARTITION BY user_id, event_type ORDER BY step) AS others_before
    FROM {{user_events}}
)
GROUP BY user_id, event_type, others_before
