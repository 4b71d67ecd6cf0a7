SELECT * FROM crm_cust_info
UNION ALL
SELECT * FROM {{feed_customers}}
