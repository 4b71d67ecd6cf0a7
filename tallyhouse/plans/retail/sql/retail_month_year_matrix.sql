SELECT kind_of_business, month(sales_month)::INTEGER AS month_number, monthname(sales_month) AS month_name,
       max(sales) FILTER (year(sales_month) = 1992) AS sales_1992,
       max(sales) FILTER (year(sales_month) = 1993) AS sales_1993,
       max(sales) FILTER (year(sales_month) = 1994) AS sales_1994
FROM retail_sales
WHERE kind_of_business IS NOT NULL AND year(sales_month) BETWEEN 1992 AND 1994
GROUP BY ALL
