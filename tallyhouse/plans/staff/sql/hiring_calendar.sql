SELECT year(first_day)::INTEGER AS year_hired, month(first_day)::INTEGER AS month_hired, empid,
       if(empid IS NULL, '**NONE**', fullname) AS employee_name
FROM generate_series(DATE '2012-01-01', DATE '2020-12-01', INTERVAL 1 MONTH) AS months (first_day)
LEFT JOIN employees ON date_trunc('month', hiredate) = first_day
