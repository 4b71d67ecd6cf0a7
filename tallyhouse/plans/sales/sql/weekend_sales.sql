SELECT year(sls_order_dt)::INTEGER AS order_year, count(*) AS line_count, sum(sls_sales)::BIGINT AS weekend_sales
FROM {{silver_sales}}
WHERE isodow(sls_order_dt) IN (6, 7) AND order_year BETWEEN 2011 AND 2013
GROUP BY order_year
