SELECT document ->> '$._id."$oid"' AS object_id, document ->> 'name' AS name, len(numbers)::INTEGER AS value_count,
       list_sum(numbers)::BIGINT AS value_sum, list_min(numbers) AS value_min, list_max(numbers) AS value_max
FROM (
    SELECT document, (document -> 'values')::BIGINT[] AS numbers
    FROM {{json_documents}}
    WHERE feed = 'series' AND kind = 'OBJECT'
)
