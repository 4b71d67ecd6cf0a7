SELECT sls_prd_key, date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS line_count,
       sum(sls_quantity)::BIGINT AS units, sum(sls_sales)::BIGINT AS sales
FROM {{silver_sales}}
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
