SELECT cust_gender AS crm_gender, erp_gender, gender, count(*) AS customers
FROM {{customers_with_erp_facts}} JOIN {{gold_dim_customers}} ON customer_id = cust_id
GROUP BY ALL
