SELECT table_name, column_name, raw_value, hex(raw_value) AS hex_value, count(*) AS row_count
FROM {{bronze_text_cells}}
WHERE is_extra IS NULL
  AND column_name IN ('cust_marital_status', 'cust_gender', 'prd_line', 'gen', 'cntry', 'cat', 'subcat', 'maintenance')
GROUP BY table_name, column_name, raw_value
