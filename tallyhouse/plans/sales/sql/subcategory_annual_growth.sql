-- Quotients are cut after one extra digit by integer division, and then rounded. That avoids float error.
SELECT *, sales_annual - sales_prev_year AS sales_diff,
       round(sales_diff::HUGEINT * 100 // nullif(sales_prev_year, 0) * 0.01, 1)::DECIMAL(22, 1) AS growth_factor
FROM (
    SELECT subcategory, order_year, sum(sales_amount)::BIGINT AS sales_annual,
           (sum(sales_annual) OVER years)::BIGINT AS sales_cumulative, lag(sales_annual) OVER years AS sales_prev_year
    FROM {{product_lines}}
    WHERE subcategory IS NOT NULL AND order_date IS NOT NULL AND sales_amount IS NOT NULL
    GROUP BY subcategory, order_year
    WINDOW years AS (PARTITION BY subcategory ORDER BY order_year)
)
