SELECT coalesce(order_month, 0) AS sort_position,
       coalesce(monthname(make_date(2000, order_month, 1)), '*** TOTAL ***') AS sale_month,
       coalesce(sum(sales_amt) FILTER (lower(category) = 'envelopes'), 0)::DECIMAL(20, 2) AS envelope_sales,
       coalesce(sum(sales_amt) FILTER (lower(category) = 'letterhead'), 0)::DECIMAL(20, 2) AS letterhead_sales,
       coalesce(sum(sales_amt) FILTER (lower(category) = 'copy paper'), 0)::DECIMAL(20, 2) AS copy_paper_sales
FROM {{lead_pairs}}
WHERE order_date IS NOT NULL
GROUP BY ROLLUP (order_month)
