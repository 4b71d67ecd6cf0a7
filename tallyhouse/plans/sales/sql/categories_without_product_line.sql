SELECT count(DISTINCT category) AS category_count, string_agg(DISTINCT category, ', ' ORDER BY category) AS categories
FROM {{gold_dim_products}}
WHERE product_line = 'NA'
