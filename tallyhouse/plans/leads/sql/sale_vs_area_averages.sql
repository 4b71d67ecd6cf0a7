-- Quotients are cut after one extra digit by integer division, and then rounded. That avoids float error.
SELECT cust_id, city, state, region, order_date, sales_amt,
       round(sum(mills) OVER c // nullif(count(mills) OVER c, 0) * 0.001, 2)::DECIMAL(10, 2) AS avg_city_sales,
       round(sum(mills) OVER s // nullif(count(mills) OVER s, 0) * 0.001, 2)::DECIMAL(10, 2) AS avg_state_sales,
       round(sum(mills) OVER r // nullif(count(mills) OVER r, 0) * 0.001, 2)::DECIMAL(10, 2) AS avg_region_sales
FROM (SELECT *, (sales_amt * 1000)::BIGINT AS mills FROM {{lead_pairs}} WHERE order_date IS NOT NULL)
WINDOW c AS (PARTITION BY order_year, order_month, city),
       s AS (PARTITION BY order_year, order_month, state),
       r AS (PARTITION BY order_year, order_month, region)
