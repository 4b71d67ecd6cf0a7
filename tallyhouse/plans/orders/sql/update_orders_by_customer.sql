SELECT * EXCLUDE (chosen)
         REPLACE (if(chosen, 'F', o_orderstatus) AS o_orderstatus, o_totalprice * if(chosen, 2, 1) AS o_totalprice)
FROM (
    SELECT *, o_custkey IN (
        SELECT c_custkey FROM customer JOIN nation ON n_nationkey = c_nationkey WHERE n_name IN ('NATION_1', 'NATION_2')
    ) AS chosen
    FROM orders
)
