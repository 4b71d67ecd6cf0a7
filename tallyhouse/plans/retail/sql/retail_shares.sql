SELECT *, (sum(sales) OVER (PARTITION BY sales_month))::BIGINT AS month_total,
       (sum(sales) OVER (PARTITION BY kind_of_business, year(sales_month)))::BIGINT AS yearly_sales,
       100 * sales / nullif(month_total, 0) AS pct_of_month, 100 * sales / nullif(yearly_sales, 0) AS pct_of_year
FROM {{retail_months}}
