SELECT sp_assigned, count(*) AS dual_buyers
FROM (
    SELECT sp_assigned, lower(cust_name) AS buyer FROM lead_sales WHERE lower(category) = 'envelopes'
    INTERSECT
    SELECT sp_assigned, lower(cust_name) FROM lead_sales WHERE lower(category) = 'letterhead'
)
WHERE sp_assigned IS NOT NULL AND buyer IS NOT NULL
GROUP BY sp_assigned
HAVING dual_buyers >= 2
