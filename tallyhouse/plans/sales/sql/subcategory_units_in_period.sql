SELECT subcategory, count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM {{product_lines}}
WHERE subcategory IS NOT NULL AND order_date BETWEEN DATE '2012-04-01' AND DATE '2013-03-31'
GROUP BY ALL
