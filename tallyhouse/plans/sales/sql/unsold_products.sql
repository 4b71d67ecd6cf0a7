SELECT product_key, product_number, product_name, category, subcategory,
       coalesce(product_name ILIKE '% red%', false) AS is_red
FROM {{gold_dim_products}} ANTI JOIN {{gold_fact_sales}} USING (product_key)
