WITH pairs AS (SELECT *, strftime(order_date, 'm%m') AS heading FROM {{lead_pairs}} WHERE order_date IS NOT NULL),
areas AS (
    SELECT 'city' AS area_level, order_year, NULL AS region, state, city, heading, sales_amt FROM pairs
    UNION ALL
    SELECT 'region', order_year, region, NULL, NULL, heading, sales_amt FROM pairs
)
SELECT area_level, order_year, region, state, city, coalesce(COLUMNS('^m\d\d$'), 0)::DECIMAL(20, 2)
FROM (
    PIVOT areas
    ON heading IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
    USING sum(sales_amt)
)
