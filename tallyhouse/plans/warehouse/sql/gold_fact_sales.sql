SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
FROM {{silver_sales}} AS lines (
    order_number, product_number, customer_id, order_date, shipping_date, due_date, sales_amount, quantity, price)
LEFT JOIN {{gold_dim_products}} USING (product_number)
LEFT JOIN {{gold_dim_customers}} USING (customer_id)
