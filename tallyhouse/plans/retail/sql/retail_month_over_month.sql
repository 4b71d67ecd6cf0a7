SELECT *, lag(sales_month) OVER months AS prev_month, lag(sales) OVER months AS prev_month_sales,
       100 * (sales - prev_month_sales) / nullif(prev_month_sales, 0) AS pct_growth
FROM {{retail_months}}
WINDOW months AS (PARTITION BY kind_of_business ORDER BY sales_month)
