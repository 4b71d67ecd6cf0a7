SELECT sp_assigned, count(*) AS sale_count, sum(sales_amt)::DECIMAL(30, 2) AS sales_total,
       count(*) FILTER (own) AS own_sale_count, (sum(sales_amt) FILTER (own))::DECIMAL(30, 2) AS own_sales_total
FROM (
    SELECT *, EXISTS (
        FROM leads AS l WHERE lower(l.cust_name) = lower(s.cust_name) AND l.sp_assigned = s.sp_assigned
    ) AS own
    FROM lead_sales AS s
)
GROUP BY sp_assigned
