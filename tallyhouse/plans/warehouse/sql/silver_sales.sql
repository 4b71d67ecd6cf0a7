SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       if(sls_order_dt BETWEEN 1e7 AND 99999999, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL)
           AS sls_order_dt,
       if(sls_ship_dt BETWEEN 1e7 AND 99999999, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL)
           AS sls_ship_dt,
       if(sls_due_dt BETWEEN 1e7 AND 99999999, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL)
           AS sls_due_dt,
       new_sales AS sls_sales, sls_quantity, new_price AS sls_price
FROM {{repaired_sales}}
