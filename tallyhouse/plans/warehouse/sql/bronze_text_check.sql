SELECT table_name, column_name, count(raw_value) AS filled_count,
       count(*) FILTER (raw_value LIKE ' %' OR raw_value LIKE '% ') AS padded_count,
       count(*) FILTER (regexp_matches(raw_value, '[\x00-\x1f]')) AS hidden_count,
       count(*) FILTER (NOT regexp_matches(raw_value, '[^\x00-\x20]')) AS blank_count,
       max(strlen(raw_value))::INTEGER AS max_bytes
FROM {{bronze_text_cells}}
GROUP BY table_name, column_name
