-- The raw order lines with both repairs beside them.
SELECT *, sls_quantity::BIGINT * abs(sls_price::BIGINT) AS expected,
       if(coalesce(sls_sales, 0) <= 0 OR sls_sales <> expected, expected, sls_sales) AS new_sales,
       if(coalesce(sls_price, 0) <= 0, round(sls_sales / nullif(sls_quantity, 0))::BIGINT, sls_price) AS new_price
FROM crm_sales_details
