-- Every sale with every lead of the same name.
SELECT l.cust_id, s.cust_name, s.sp_assigned, category, order_date, sales_amt,
       l.sp_assigned AS lead_sp, city, state, region, lead_date,
       year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month
FROM lead_sales AS s JOIN leads AS l ON lower(s.cust_name) = lower(l.cust_name)
