SELECT o_orderkey AS orderkey, o_custkey AS custkey, o_orderstatus AS orderstatus,
       TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS totalprice, o_orderdate::DATE AS orderdate,
       o_orderpriority AS orderpriority
FROM orders
