-- The difference of two yyyymmdd numbers holds the whole years between them above its last four digits.
WITH lines AS (
    SELECT country, gender, customer_id,
           (strftime(sls_order_dt, '%Y%m%d')::INTEGER
               - strftime(min(sls_order_dt) OVER (PARTITION BY customer_id), '%Y%m%d')::INTEGER) // 10000 AS period
    FROM {{silver_sales}} JOIN {{gold_dim_customers}} ON customer_id = sls_cust_id
    WHERE sls_order_dt IS NOT NULL
)
SELECT country, gender, count(DISTINCT customer_id) AS cohort_size,
       100 * nullif(count(DISTINCT customer_id) FILTER (period = 0), 0) / cohort_size AS yr0,
       100 * nullif(count(DISTINCT customer_id) FILTER (period = 1), 0) / cohort_size AS yr1,
       100 * nullif(count(DISTINCT customer_id) FILTER (period = 2), 0) / cohort_size AS yr2
FROM lines
GROUP BY country, gender
