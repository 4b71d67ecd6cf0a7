SELECT cust_id, lead_date, order_date, (order_date - lead_date)::INTEGER AS days_after, sales_amt
FROM {{lead_pairs}}
WHERE days_after <= 7
