WITH lines AS {{silver_sales}}
SELECT unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY))::DATE AS zero_sales_date FROM lines
EXCEPT
SELECT sls_order_dt FROM lines
