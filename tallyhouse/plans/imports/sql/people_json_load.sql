WITH elements AS (
    SELECT DISTINCT (e ->> 'id')::BIGINT AS id, e ->> 'first_name' AS first_name, e ->> 'last_name' AS last_name,
           e ->> 'email' AS email
    FROM (SELECT unnest(document -> '$[*]') AS e FROM {{json_documents}} WHERE feed = 'people' AND kind = 'ARRAY')
)
SELECT * FROM elements WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM elements)
           + row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST),
       first_name, last_name, email
FROM elements
WHERE id IS NULL
