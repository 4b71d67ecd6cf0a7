SELECT * FROM orders WHERE NOT EXISTS (FROM customer WHERE c_custkey = o_custkey AND c_mktsegment = 'MACHINERY')
