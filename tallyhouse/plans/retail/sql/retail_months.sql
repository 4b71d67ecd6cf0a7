-- Each kind's sales per calendar month.
SELECT kind_of_business, date_trunc('month', r.sales_month)::DATE AS sales_month, sum(r.sales)::BIGINT AS sales
FROM retail_sales AS r
WHERE kind_of_business IS NOT NULL AND r.sales_month IS NOT NULL
GROUP BY ALL
