-- The fact's lines with the attributes of their product.
SELECT *, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month
FROM {{gold_fact_sales}} LEFT JOIN {{gold_dim_products}} USING (product_key)
