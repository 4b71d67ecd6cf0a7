SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice, c_name AS customer_name,
       if(o_orderdate < TIMESTAMP '1999-01-01', 'Archived', 'Active') AS status
FROM orders LEFT JOIN customer ON c_custkey = o_custkey AND o_orderdate < TIMESTAMP '1999-01-01'
