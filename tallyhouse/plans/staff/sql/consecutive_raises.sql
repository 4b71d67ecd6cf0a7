WITH yearly AS (
    SELECT empid, fullname, year(change_date)::INTEGER AS pay_year, last(salary ORDER BY change_date, salary) AS pay
    FROM {{pay_entries}}
    GROUP BY ALL
), rises AS (
    SELECT *
    FROM yearly
    WINDOW years AS (PARTITION BY empid ORDER BY pay_year)
    QUALIFY pay < lead(pay) OVER years AND lead(pay) OVER years < lead(pay, 2) OVER years
)
SELECT empid, fullname, min(pay_year) AS first_rise_year, count(*) AS rise_count FROM rises GROUP BY ALL
