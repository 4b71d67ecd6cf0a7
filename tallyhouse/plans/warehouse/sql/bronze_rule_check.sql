WITH verdicts (rule_name, failures) AS (
    SELECT 'cost_positive', list(prd_cost <= 0) FROM crm_prd_info
    UNION ALL SELECT 'end_after_start', list(prd_end_date < prd_start_dt) FROM crm_prd_info
    UNION ALL SELECT 'order_date_range', list(sls_order_dt NOT BETWEEN 19000101 AND 20500101) FROM crm_sales_details
    UNION ALL SELECT 'ship_date_range', list(sls_ship_dt NOT BETWEEN 19000101 AND 20500101) FROM crm_sales_details
    UNION ALL SELECT 'due_date_range', list(sls_due_dt NOT BETWEEN 19000101 AND 20500101) FROM crm_sales_details
    UNION ALL SELECT 'amount_matches', list(sls_sales <> sls_quantity::BIGINT * sls_price) FROM crm_sales_details
    UNION ALL SELECT 'cid_prefix', list(cid[1:1] NOT IN ('N', 'n')) FROM erp_cust
)
SELECT rule_name,
       coalesce(len([1 FOR failed IN failures IF NOT failed]), 0) AS rows_passed,
       coalesce(len([1 FOR failed IN failures IF failed]), 0) AS rows_failed,
       coalesce(len([1 FOR failed IN failures IF failed IS NULL]), 0) AS rows_unknown
FROM verdicts
