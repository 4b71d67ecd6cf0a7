-- Each silver customer with the best of what the ERP says about them.
WITH people AS {{silver_erp_customers}}, places AS {{silver_erp_locations}}
SELECT *,
       (SELECT max(bdate) FROM people WHERE cid = cust_key) AS birthdate,
       (SELECT gen FROM people WHERE cid = cust_key ORDER BY gen = 'NA', gen DESC LIMIT 1) AS erp_gender,
       (SELECT cntry FROM places WHERE cid = cust_key ORDER BY cntry = 'NA', cntry DESC LIMIT 1) AS country
FROM {{silver_customers}}
