SELECT l_partkey AS place1, l_suppkey AS place2, l_quantity AS distance, count(*) OVER pair AS link_count
FROM lineitem
WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_quantity IS NOT NULL
WINDOW pair AS (PARTITION BY list_sort([l_partkey, l_suppkey]))
QUALIFY row_number() OVER (pair ORDER BY l_quantity, l_partkey) = 1
