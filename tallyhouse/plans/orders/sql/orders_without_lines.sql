SELECT * FROM orders ANTI JOIN lineitem ON l_orderkey = o_orderkey
