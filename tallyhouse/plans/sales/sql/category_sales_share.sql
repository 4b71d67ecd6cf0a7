-- Quotients are cut after one extra digit by integer division, and then rounded. That avoids float error.
SELECT *, (sum(sales) OVER ())::BIGINT AS overall_sales,
       round(sales::HUGEINT * 10000 // nullif(sum(sales) OVER (), 0) * 0.01, 1)::DECIMAL(22, 1) AS pct_of_overall
FROM (
    SELECT category, string_agg(DISTINCT subcategory, ', ' ORDER BY subcategory) AS subcategories,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales
    FROM {{gold_dim_products}} LEFT JOIN {{gold_fact_sales}} USING (product_key)
    WHERE category IS NOT NULL
    GROUP BY category
)
