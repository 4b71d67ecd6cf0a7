-- The uploaded lines that are complete JSON values.
SELECT feed, document, json_type(document) AS kind
FROM (
    SELECT feed, CASE WHEN json_valid(line) THEN line::JSON END AS document
    FROM uploads
    WHERE feed IN ('people', 'quotes', 'posts', 'series')
)
