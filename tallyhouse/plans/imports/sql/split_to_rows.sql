SELECT doc_id, generate_subscripts(items, 1)::INTEGER AS item_no, unnest(items) AS item
FROM (SELECT doc_id, coalesce(string_split(text, ','), [NULL]) AS items FROM documents)
