SELECT (document ->> '_id')::BIGINT AS post_id, document ->> 'title' AS title, document ->> 'author' AS author,
       (document ->> '$.metadata.views')::BIGINT AS views, (document ->> '$.metadata.likes')::BIGINT AS likes,
       comment_no::INTEGER AS comment_no, entry ->> 'user' AS comment_user, entry ->> 'text' AS comment_text
FROM (
    SELECT document, document -> '$.comments[*]' AS entries
    FROM {{json_documents}}
    WHERE feed = 'posts' AND kind = 'OBJECT'
)
LEFT JOIN LATERAL (SELECT unnest(entries) AS entry, generate_subscripts(entries, 1) AS comment_no) ON true
