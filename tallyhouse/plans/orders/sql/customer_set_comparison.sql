WITH a AS (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1999),
b AS (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 2000),
results (operation, member) AS (
    SELECT 'union', * FROM (FROM a UNION FROM b)
    UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b)
    UNION ALL SELECT 'except', * FROM (FROM a EXCEPT FROM b)
    UNION ALL SELECT DISTINCT 'not_in', * FROM a WHERE o_custkey NOT IN (FROM b)
)
SELECT operation, o_custkey, count(*) AS order_count
FROM results JOIN (FROM a UNION ALL FROM b) ON member IS NOT DISTINCT FROM o_custkey
GROUP BY ALL
