SELECT *, (count(sales) OVER recent)::INTEGER AS records_count, avg(sales) OVER recent AS moving_avg,
       (sum(sales) OVER (PARTITION BY kind_of_business, year(sales_month) ORDER BY sales_month))::BIGINT AS sales_ytd,
       (sum(sales) OVER (PARTITION BY kind_of_business ORDER BY sales_month))::BIGINT AS sales_cumulative
FROM {{retail_months}}
WINDOW recent AS (PARTITION BY kind_of_business ORDER BY sales_month RANGE INTERVAL 11 MONTH PRECEDING)
