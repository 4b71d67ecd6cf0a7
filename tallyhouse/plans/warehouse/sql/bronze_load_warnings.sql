SELECT feed AS table_name, file_name, line_no, line, ragged,
       coalesce(array_to_string(d.defaulted, ','), '') AS defaulted
FROM {{feed_damage}} AS d
WHERE ragged OR len(d.defaulted) > 0
