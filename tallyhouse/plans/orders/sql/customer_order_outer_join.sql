SELECT c_custkey, c_name,
       ['Bronze', 'Silver', 'Gold'][1 + (c_acctbal >= 2000)::INTEGER + (c_acctbal > 3000)::INTEGER] AS tier,
       n_name, o_orderkey, o_totalprice
FROM customer
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN orders ON o_custkey = c_custkey AND year(o_orderdate) = 2000
