SELECT 'crm_cust_info' AS table_name, count(*) AS row_count, 7 AS column_count FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', count(*), 7 FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*), 9 FROM crm_sales_details
UNION ALL SELECT 'erp_cust', count(*), 3 FROM erp_cust
UNION ALL SELECT 'erp_loc', count(*), 2 FROM erp_loc
UNION ALL SELECT 'erp_px_cat', count(*), 4 FROM erp_px_cat
