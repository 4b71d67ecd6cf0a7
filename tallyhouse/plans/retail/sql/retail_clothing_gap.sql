SELECT year(sales_month)::INTEGER AS sales_year,
       (sum(sales) FILTER (kind_of_business LIKE 'W%'))::BIGINT AS womens_sales,
       (sum(sales) FILTER (kind_of_business LIKE 'M%'))::BIGINT AS mens_sales,
       womens_sales - mens_sales AS womens_minus_mens, -womens_minus_mens AS mens_minus_womens,
       womens_sales / nullif(mens_sales, 0) AS womens_times_of_mens,
       100 * womens_minus_mens / nullif(mens_sales, 0) AS womens_pct_over_mens
FROM retail_sales
WHERE kind_of_business IN ('Women''s clothing stores', 'Men''s clothing stores') AND sales_month <= DATE '2019-12-01'
GROUP BY sales_year
