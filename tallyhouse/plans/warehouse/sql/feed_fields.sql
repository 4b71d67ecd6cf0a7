-- Every data line of the CSV feeds, with each field as text, as an integer and as a day.
SELECT feed, file_name, line_no, line, field_count, texts,
       [CASE WHEN regexp_full_match(f, '-?[0-9]+') THEN TRY_CAST(f AS BIGINT) END FOR f IN trimmed] AS longs,
       [CASE WHEN regexp_full_match(f, '-?[0-9]+') THEN TRY_CAST(f AS INTEGER) END FOR f IN trimmed] AS ints,
       [CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f >= '0001'
             THEN TRY_CAST(f AS DATE) END FOR f IN trimmed] AS days
FROM (
    SELECT *, len(string_split(line, ',')) AS field_count, string_split(line || ',,,,,,,,', ',') AS texts,
           [trim(f, ' ' || chr(13)) FOR f IN string_split(line, ',')] AS trimmed
    FROM uploads
    WHERE line_no > 1 AND (feed LIKE 'crm%' OR feed LIKE 'erp%')
)
