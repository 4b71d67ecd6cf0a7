SELECT * EXCLUDE (chosen)
         REPLACE (if(chosen, 'O', o_orderstatus) AS o_orderstatus, if(chosen, NULL, o_orderpriority) AS o_orderpriority)
FROM (SELECT *, o_orderstatus = 'P' AND year(o_orderdate) >= 2000 AS chosen FROM orders)
