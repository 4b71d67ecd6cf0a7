WITH silver AS (
    SELECT 'crm_cust_info' AS table_name, list_value(UNPACK(COLUMNS(*)::TEXT)) AS cells FROM {{silver_customers}}
    UNION ALL SELECT 'crm_prd_info', list_value(UNPACK(COLUMNS(*)::TEXT)) FROM {{silver_products}}
    UNION ALL SELECT 'crm_sales_details', list_value(UNPACK(COLUMNS(*)::TEXT)) FROM {{silver_sales}}
    UNION ALL SELECT 'erp_cust', list_value(UNPACK(COLUMNS(*)::TEXT)) FROM {{silver_erp_customers}}
    UNION ALL SELECT 'erp_loc', list_value(UNPACK(COLUMNS(*)::TEXT)) FROM {{silver_erp_locations}}
    UNION ALL SELECT 'erp_px_cat', list_value(UNPACK(COLUMNS(*)::TEXT)) FROM {{silver_categories}}
)
SELECT table_name, row_count AS bronze_rows, count(cells) AS silver_rows,
       coalesce(sum(len([1 FOR cell IN cells IF cell IS NULL])), 0)::BIGINT AS null_cells,
       coalesce(sum(len([1 FOR cell IN cells IF cell = 'NA'])), 0)::BIGINT AS na_cells
FROM {{bronze_shapes}} LEFT JOIN silver USING (table_name)
GROUP BY table_name, row_count
