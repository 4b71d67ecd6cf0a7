WITH kept AS (
    SELECT DISTINCT ON (prd_key) *
    FROM {{silver_products}}
    WHERE prd_end_dt IS NULL
    ORDER BY prd_key, prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, cat_id DESC NULLS LAST,
             prd_nm DESC NULLS LAST, prd_cost DESC NULLS LAST, prd_line DESC NULLS LAST
), tree AS (
    SELECT id AS cat_id, max(cat) AS category, max(subcat) AS subcategory, max(maintenance) AS maintenance
    FROM {{silver_categories}}
    GROUP BY id
)
SELECT rank() OVER (ORDER BY prd_start_dt NULLS FIRST, prd_key NULLS FIRST) AS product_key, prd_id AS product_id,
       prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id, category, subcategory, maintenance,
       prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date
FROM kept LEFT JOIN tree USING (cat_id)
