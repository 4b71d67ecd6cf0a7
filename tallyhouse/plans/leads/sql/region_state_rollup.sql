SELECT (grouping(p.region) + grouping(p.state))::INTEGER AS total_level,
       if(total_level = 2, 'ALL REGIONS', p.region) AS region, if(total_level > 0, 'ALL STATES', p.state) AS state,
       sum(sales_amt)::DECIMAL(20, 2) AS state_sales, count(*) AS conversion_count
FROM {{lead_pairs}} AS p
GROUP BY ROLLUP (p.region, p.state)
