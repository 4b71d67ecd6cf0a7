SELECT row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS sort_position,
       o_orderkey, o_custkey, o_totalprice
FROM orders
QUALIFY sort_position BETWEEN 7 AND 9
