SELECT cust_id, cust_name, sp_assigned, category, order_date, sales_amt FROM {{lead_pairs}}
