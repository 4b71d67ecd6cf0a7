SELECT count(*) AS unsold_count, string_agg(subcategory, ', ' ORDER BY subcategory) AS unsold_list
FROM (
    SELECT subcategory FROM {{gold_dim_products}} WHERE subcategory IS NOT NULL
    EXCEPT
    SELECT subcategory FROM {{product_lines}} WHERE order_year BETWEEN 2011 AND 2013
)
