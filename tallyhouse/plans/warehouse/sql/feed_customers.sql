-- The customer feed as typed rows.
SELECT coalesce(longs[1], 0) AS cust_id, texts[2] AS cust_key, texts[3] AS cust_firstname, texts[4] AS cust_lastname,
       texts[5] AS cust_marital_status, texts[6] AS cust_gender, days[7] AS cust_create_date
FROM {{feed_fields}}
WHERE feed = 'crm_cust_info'
