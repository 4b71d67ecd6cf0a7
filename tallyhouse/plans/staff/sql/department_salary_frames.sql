SELECT empid, deptid, salary, lag(salary) OVER by_name AS prev_salary, lead(salary) OVER by_name AS next_salary,
       first_value(salary) OVER by_name AS first_salary,
       last_value(salary) OVER (by_name ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS last_salary,
       (sum(salary) OVER by_name)::DECIMAL(20, 2) AS running_total,
       (avg(salary::DOUBLE) OVER (by_name ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)) AS centered_avg
FROM employees
WINDOW by_name AS (PARTITION BY deptid ORDER BY fullname NULLS FIRST, empid)
