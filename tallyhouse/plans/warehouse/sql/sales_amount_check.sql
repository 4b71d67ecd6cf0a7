SELECT sls_sales AS old_sales, sls_quantity AS quantity, sls_price AS old_price, new_sales, new_price,
       count(*) AS row_count
FROM {{repaired_sales}}
WHERE least(coalesce(sls_sales, 0), coalesce(sls_quantity, 0), coalesce(sls_price, 0)) <= 0
   OR sls_sales <> sls_quantity::BIGINT * sls_price
GROUP BY ALL
