-- Quotients are cut after one extra digit by integer division, and then rounded. That avoids float error.
SELECT category, (rank() OVER (PARTITION BY category ORDER BY avg_sales DESC))::INTEGER AS sales_rank, avg_sales,
       string_agg(product_name, ', ' ORDER BY product_name) AS product_names
FROM (
    SELECT category, product_name, round(sum(sales_amount) * 1000 // count(*) * 0.001, 2)::DECIMAL(22, 2) AS avg_sales
    FROM {{product_lines}}
    WHERE order_year = 2013 AND product_name IS NOT NULL AND sales_amount IS NOT NULL
    GROUP BY category, product_name
)
GROUP BY category, avg_sales
QUALIFY sales_rank <= 5
