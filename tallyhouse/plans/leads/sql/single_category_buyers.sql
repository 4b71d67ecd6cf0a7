SELECT lower(cust_name) AS buyer, min(cust_name) AS spelling, count(*) AS sale_count
FROM lead_sales
WHERE cust_name IS NOT NULL AND category IS NOT NULL
GROUP BY buyer
HAVING list(DISTINCT lower(category)) = ['copy paper']
