SELECT *, 100 * (yearly_sales - prev_year_sales) / nullif(prev_year_sales, 0) AS pct_from_previous,
       100 * (yearly_sales - base_year_sales) / nullif(base_year_sales, 0) AS pct_from_base
FROM (
    SELECT kind_of_business, year(sales_month)::INTEGER AS sales_year, sum(sales)::BIGINT AS yearly_sales,
           lag(yearly_sales) OVER years AS prev_year_sales, first_value(yearly_sales) OVER years AS base_year_sales
    FROM {{retail_months}}
    GROUP BY kind_of_business, sales_year
    WINDOW years AS (PARTITION BY kind_of_business ORDER BY sales_year)
)
