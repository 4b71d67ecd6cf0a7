-- Quotients are cut after one extra digit by integer division, and then rounded. That avoids float error.
WITH pairs AS (
    SELECT *, sales_amt = min(sales_amt) OVER months AS is_min, sales_amt = max(sales_amt) OVER months AS is_max
    FROM {{lead_pairs}}
    WHERE order_date IS NOT NULL
    WINDOW months AS (PARTITION BY order_year, order_month)
), sold AS (
    SELECT rank() OVER (ORDER BY order_year, order_month) AS place, order_year, order_month,
           sum(sales_amt)::DECIMAL(20, 2) AS monthly_sales,
           min(sales_amt) AS min_sales_amt, max(category) FILTER (is_min) AS min_sales_cat,
           max(lead_sp) FILTER (is_min) AS min_sales_sp, max(city) FILTER (is_min) AS min_sales_city,
           max(state) FILTER (is_min) AS min_sales_state, max(region) FILTER (is_min) AS min_sales_region,
           max(sales_amt) AS max_sales_amt, max(category) FILTER (is_max) AS max_sales_cat,
           max(lead_sp) FILTER (is_max) AS max_sales_sp, max(city) FILTER (is_max) AS max_sales_city,
           max(state) FILTER (is_max) AS max_sales_state, max(region) FILTER (is_max) AS max_sales_region
    FROM pairs
    GROUP BY order_year, order_month
), registered AS (
    SELECT year(lead_date)::INTEGER AS lead_year, month(lead_date)::INTEGER AS lead_month,
           count(DISTINCT cust_id) AS num_leads, rank() OVER months AS place, lag(num_leads) OVER months AS earlier
    FROM leads
    WHERE lead_date IS NOT NULL
    GROUP BY lead_year, lead_month
    WINDOW months AS (ORDER BY lead_year, lead_month)
)
SELECT order_year, order_month, lead_year, lead_month, num_leads,
       CASE WHEN earlier > 0 THEN round((num_leads - earlier) * 100000 // earlier * 0.001, 2)
            WHEN num_leads IS NOT NULL THEN 0 END::DECIMAL(22, 2) AS pct_lead_growth,
       sold.* EXCLUDE (place, order_year, order_month)
FROM sold LEFT JOIN registered USING (place)
