SELECT event_id, CASE WHEN props_valid THEN (props ->> 'k')::BIGINT END AS k, props_valid
FROM (SELECT *, CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END AS props_valid FROM events)
