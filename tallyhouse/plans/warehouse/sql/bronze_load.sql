SELECT feed AS table_name, count(line) AS rows_loaded, count(*) FILTER (ragged) AS ragged_lines,
       CAST(coalesce(sum(len(defaulted)), 0) AS BIGINT) AS defaulted_fields
FROM (VALUES ('crm_cust_info'), ('crm_prd_info'), ('crm_sales_details'), ('erp_cust'), ('erp_loc'), ('erp_px_cat'))
    AS feeds (feed)
LEFT JOIN {{feed_damage}} USING (feed)
GROUP BY feed
