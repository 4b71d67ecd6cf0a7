PIVOT (SELECT subcategory, strftime(order_date, 'm%m') AS heading FROM {{product_lines}} WHERE order_year = 2013)
ON heading IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
USING count(*)
GROUP BY subcategory
