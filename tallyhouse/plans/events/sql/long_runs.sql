-- All rows of a run have the same number of rows of other types before them.
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY event_id, event_type NULLS FIRST) AS step FROM events)
SELECT event_type, min(event_id) AS first_event_id, max(event_id) AS last_event_id, count(*) AS run_length,
       string_agg(event_id::TEXT, ',' ORDER BY event_id) AS event_ids
FROM (SELECT *, step - rank() OVER (PARTITION BY event_type ORDER BY step) AS others_before FROM numbered)
WHERE event_type IS NOT NULL
GROUP BY event_type, others_before
HAVING run_length >= 3
