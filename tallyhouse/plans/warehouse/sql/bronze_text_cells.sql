-- Every value of every bronze text column, and one extra null per column so that empty tables show too.
WITH extra AS (SELECT true AS is_extra)
SELECT 'crm_cust_info' AS table_name, column_name, raw_value, is_extra
FROM (FROM crm_cust_info UNION ALL BY NAME FROM extra) UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (cust_key, cust_firstname, cust_lastname, cust_marital_status, cust_gender))
UNION ALL SELECT 'crm_prd_info', column_name, raw_value, is_extra
FROM (FROM crm_prd_info UNION ALL BY NAME FROM extra) UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (prd_key, prd_nm, prd_line))
UNION ALL SELECT 'crm_sales_details', column_name, raw_value, is_extra
FROM (FROM crm_sales_details UNION ALL BY NAME FROM extra) UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (sls_ord_num, sls_prd_key))
UNION ALL SELECT 'erp_cust', column_name, raw_value, is_extra
FROM (FROM erp_cust UNION ALL BY NAME FROM extra) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (cid, gen))
UNION ALL SELECT 'erp_loc', column_name, raw_value, is_extra
FROM (FROM erp_loc UNION ALL BY NAME FROM extra) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (cid, cntry))
UNION ALL SELECT 'erp_px_cat', column_name, raw_value, is_extra
FROM (FROM erp_px_cat UNION ALL BY NAME FROM extra) UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (id, cat, subcat, maintenance))
