SELECT sls_ord_num, sls_prd_key, sls_due_dt, sls_sales, (DATE '2014-03-01' - sls_due_dt)::INTEGER AS days_overdue,
       coalesce(sls_order_dt >= DATE '2014-03-01' - 30, false) AS is_recent
FROM {{silver_sales}}
WHERE sls_due_dt < DATE '2014-03-01' AND (sls_ship_dt IS NULL OR sls_ship_dt > DATE '2014-03-01')
