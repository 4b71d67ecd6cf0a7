-- Quotients are cut after one extra digit by integer division, and then rounded. That avoids float error.
SELECT product_line, round(sum(price) * 1000 // nullif(count(price), 0) * 0.001, 2)::DECIMAL(22, 2) AS avg_price
FROM {{product_lines}}
WHERE order_year = 2012
GROUP BY ALL
