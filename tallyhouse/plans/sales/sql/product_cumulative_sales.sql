SELECT order_year, order_month, product_number, product_name, sum(sales_amount)::BIGINT AS sales,
       (sum(sales) OVER (PARTITION BY product_number, order_year ORDER BY order_month))::BIGINT AS cumulative_sales
FROM {{product_lines}}
WHERE order_year IN (2011, 2012)
GROUP BY order_year, order_month, product_number, product_name
