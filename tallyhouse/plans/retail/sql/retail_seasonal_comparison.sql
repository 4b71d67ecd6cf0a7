SELECT *, last_value(sales_month) OVER earlier AS prev_year_month, last_value(sales) OVER earlier AS prev_year_sales,
       (count(sales) OVER earlier)::INTEGER AS prior_count,
       100 * sales / nullif(avg(sales) OVER earlier, 0) AS pct_of_prior,
       if(prior_count = 3, pct_of_prior, NULL) AS pct_of_3_prev
FROM {{retail_months}}
WINDOW earlier AS (
    PARTITION BY kind_of_business, month(sales_month) ORDER BY sales_month ROWS 3 PRECEDING EXCLUDE CURRENT ROW
)
