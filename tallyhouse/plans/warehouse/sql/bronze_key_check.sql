WITH keys (table_name, key_value, blank) AS (
    SELECT 'crm_cust_info', cust_id::TEXT, '0' FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', prd_id::TEXT, '0' FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', sls_ord_num, '' FROM crm_sales_details
    UNION ALL SELECT 'erp_cust', cid, '' FROM erp_cust
    UNION ALL SELECT 'erp_loc', cid, '' FROM erp_loc
    UNION ALL SELECT 'erp_px_cat', id, '' FROM erp_px_cat
)
SELECT table_name, key_value, if(coalesce(key_value, blank) = blank, 'missing', 'repeated') AS problem,
       count(*) AS row_count
FROM keys
GROUP BY ALL
HAVING problem = 'missing' OR row_count > 1
