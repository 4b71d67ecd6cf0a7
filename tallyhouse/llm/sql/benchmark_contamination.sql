WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
numbered AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM numbered
),
sought AS (SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(10, n)),
offered AS (
    SELECT id AS doc_id, place, run[1:width] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS width FROM sought) ON width <= len(run)
    WHERE NOT is_item
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit FROM offered JOIN sought USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM words LEFT JOIN found ON found.doc_id = id
WHERE NOT is_item
