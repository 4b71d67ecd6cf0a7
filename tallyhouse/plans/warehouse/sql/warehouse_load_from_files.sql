-- The feeds take the names of the bronze tables, so the gold definitions read them instead.
WITH fields AS MATERIALIZED {{feed_fields}},
crm_cust_info AS {{feed_customers}},
crm_prd_info (prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt) AS (
    SELECT coalesce(longs[1], 0), texts[2], texts[3], coalesce(ints[4], 0), texts[5], days[6]::TIMESTAMP
    FROM fields WHERE feed = 'crm_prd_info'
),
crm_sales_details (
    sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
) AS (
    SELECT texts[1], texts[2], coalesce(longs[3], 0), coalesce(ints[4], 0), coalesce(ints[5], 0), coalesce(ints[6], 0),
           coalesce(ints[7], 0), coalesce(ints[8], 0), coalesce(ints[9], 0)
    FROM fields WHERE feed = 'crm_sales_details'
),
erp_cust (cid, bdate, gen) AS (SELECT texts[1], days[2], texts[3] FROM fields WHERE feed = 'erp_cust'),
erp_loc (cid, cntry) AS (SELECT texts[1], texts[2] FROM fields WHERE feed = 'erp_loc'),
erp_px_cat (id, cat, subcat, maintenance) AS (
    SELECT texts[1], texts[2], texts[3], texts[4] FROM fields WHERE feed = 'erp_px_cat'
)
SELECT order_number, order_date, sales_amount, quantity, price, customer_key, customer_id, country, gender,
       product_key, product_number, category, product_line
FROM {{gold_fact_sales}}
LEFT JOIN {{gold_dim_customers}} USING (customer_key)
LEFT JOIN {{gold_dim_products}} USING (product_key)
