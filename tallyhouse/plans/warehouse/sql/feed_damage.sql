-- Every data line of the warehouse feeds, with what the load holds against it.
SELECT feed, file_name, line_no, line,
       field_count <> CASE feed WHEN 'crm_sales_details' THEN 9 WHEN 'erp_cust' THEN 3 WHEN 'erp_loc' THEN 2
                                WHEN 'erp_px_cat' THEN 4 ELSE 7 END AS ragged,
       [name FOR name IN CASE feed
           WHEN 'crm_cust_info' THEN [
               if(longs[1] IS NULL, 'cust_id', NULL), if(days[7] IS NULL, 'cust_create_date', NULL)]
           WHEN 'crm_prd_info' THEN [
               if(longs[1] IS NULL, 'prd_id', NULL), if(ints[4] IS NULL, 'prd_cost', NULL),
               if(days[6] IS NULL, 'prd_start_dt', NULL), if(days[7] IS NULL, 'prd_end_date', NULL)]
           WHEN 'crm_sales_details' THEN [
               if(longs[3] IS NULL, 'sls_cust_id', NULL), if(ints[4] IS NULL, 'sls_order_dt', NULL),
               if(ints[5] IS NULL, 'sls_ship_dt', NULL), if(ints[6] IS NULL, 'sls_due_dt', NULL),
               if(ints[7] IS NULL, 'sls_sales', NULL), if(ints[8] IS NULL, 'sls_quantity', NULL),
               if(ints[9] IS NULL, 'sls_price', NULL)]
           WHEN 'erp_cust' THEN [if(days[2] IS NULL, 'bdate', NULL)]
           ELSE [] END IF name IS NOT NULL] AS defaulted
FROM {{feed_fields}}
