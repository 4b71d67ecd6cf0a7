SELECT *
FROM (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           sls_prd_key IS NOT NULL
               AND NOT EXISTS (FROM {{silver_products}} WHERE prd_key = sls_prd_key) AS product_missing,
           sls_cust_id IS NOT NULL
               AND NOT EXISTS (FROM {{silver_customers}} WHERE cust_id = sls_cust_id) AS customer_missing
    FROM crm_sales_details
)
WHERE product_missing OR customer_missing
