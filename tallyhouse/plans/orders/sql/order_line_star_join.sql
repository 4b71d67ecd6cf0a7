SELECT l_orderkey, l_linenumber, o_orderdate, o_orderstatus, c_name, p_name, s_name, l_quantity,
       l_quantity * p_retailprice AS total_price
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN part ON p_partkey = l_partkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
