-- Quotients are cut after one extra digit by integer division, and then rounded. That avoids float error.
SELECT category, order_month, sales,
       round(sum(sales) OVER recent * 1000 // nullif(count(sales) OVER recent, 0) * 0.001, 2)::DECIMAL(22, 2)
           AS rolling_avg
FROM (
    SELECT category, order_month, sum(sales_amount)::BIGINT AS sales
    FROM {{product_lines}}
    WHERE category IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY category ORDER BY order_month ROWS 2 PRECEDING)
