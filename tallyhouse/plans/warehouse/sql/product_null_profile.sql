WITH products AS (SELECT list_value(UNPACK(COLUMNS(*)::TEXT)) AS cells FROM {{gold_dim_products}})
SELECT column_name, column_position, count(cells) AS row_count,
       count(cells) FILTER (cells[column_position] IS NULL) AS null_count,
       count(cells) FILTER (upper(cells[column_position]) = marker) AS marker_count
FROM (VALUES ('product_key', 1, '0'), ('product_id', 2, '0'), ('product_number', 3, 'NA'), ('product_name', 4, 'NA'),
             ('category_id', 5, 'NA'), ('category', 6, 'NA'), ('subcategory', 7, 'NA'), ('maintenance', 8, 'NA'),
             ('cost', 9, '0'), ('product_line', 10, 'NA'), ('start_date', 11, NULL))
    AS listed (column_name, column_position, marker)
LEFT JOIN products ON true
GROUP BY column_name, column_position
