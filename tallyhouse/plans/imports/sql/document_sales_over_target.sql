SELECT (e ->> '_id')::BIGINT AS quote_id, (e ->> 'quantity')::BIGINT AS quantity, (e ->> 'price')::BIGINT AS price,
       (e ->> 'targetPrice')::BIGINT AS target_price,
       TRY_CAST(quantity::HUGEINT * price - target_price AS BIGINT) AS excess
FROM (SELECT unnest(document -> '$[*]') AS e FROM {{json_documents}} WHERE feed = 'quotes' AND kind = 'ARRAY')
WHERE quantity::HUGEINT * price > target_price
