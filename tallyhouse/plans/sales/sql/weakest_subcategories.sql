SELECT category, subcategory, sum(sales_amount)::BIGINT AS total_sales
FROM {{product_lines}}
WHERE order_year = 2013 AND order_month >= 10
  AND category IS NOT NULL AND subcategory IS NOT NULL AND sales_amount IS NOT NULL
GROUP BY category, subcategory
QUALIFY total_sales = min(total_sales) OVER (PARTITION BY category)
