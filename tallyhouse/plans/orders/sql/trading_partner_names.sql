SELECT c_name AS partner_name FROM customer
UNION
SELECT s_name FROM supplier
