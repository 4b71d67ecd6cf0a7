SELECT product_name,
       coalesce(sum(sales_amount) FILTER (year(order_date) = 2012), 0)::BIGINT AS sales_2012,
       coalesce(sum(sales_amount) FILTER (year(order_date) = 2013), 0)::BIGINT AS sales_2013,
       coalesce(sum(sales_amount) FILTER (year(order_date) = 2014), 0)::BIGINT AS sales_2014
FROM {{gold_dim_products}} LEFT JOIN {{gold_fact_sales}} USING (product_key)
WHERE product_name ILIKE '%sleeve%'
GROUP BY product_name
