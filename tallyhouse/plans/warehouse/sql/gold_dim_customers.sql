SELECT rank() OVER (ORDER BY cust_id) AS customer_key, cust_id AS customer_id, cust_key AS customer_number,
       cust_firstname AS first_name, cust_lastname AS last_name, country, cust_marital_status AS marital_status,
       coalesce(nullif(cust_gender, 'NA'), erp_gender, 'NA') AS gender, birthdate, cust_create_date AS create_date
FROM {{customers_with_erp_facts}}
