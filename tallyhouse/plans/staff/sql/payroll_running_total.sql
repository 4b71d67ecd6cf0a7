SELECT empid, hiredate, salary,
       if(hiredate IS NULL, NULL, sum(salary) OVER (ORDER BY hiredate NULLS LAST))::DECIMAL(20, 2) AS running_total,
       if(lag(salary) OVER by_id IS NULL, 0, salary - lag(salary) OVER by_id)::DECIMAL(11, 2) AS salary_step
FROM employees
WINDOW by_id AS (ORDER BY empid)
