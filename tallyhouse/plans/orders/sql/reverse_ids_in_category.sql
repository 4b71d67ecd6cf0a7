SELECT unnest(list(p_partkey ORDER BY p_partkey)) AS p_partkey,
       unnest(list(p_name ORDER BY p_partkey)) AS p_name,
       p_type,
       unnest(list(p_partkey ORDER BY p_partkey DESC)) AS reversed_key
FROM part
GROUP BY p_type
