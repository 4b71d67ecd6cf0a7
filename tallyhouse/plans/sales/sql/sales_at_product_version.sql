SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, prd_id, prd_start_dt, prd_cost
FROM {{silver_sales}}
LEFT JOIN {{silver_products}}
    ON prd_key = sls_prd_key AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
