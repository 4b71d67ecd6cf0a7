SELECT if(grouping(deptid) = 1, 'ALL DEPTS', deptid::TEXT) AS department, count(salary) AS salary_count,
       quantile_cont(salary::DECIMAL(11, 3), 0.5)::DECIMAL(11, 3) AS median_salary
FROM employees
GROUP BY ROLLUP (deptid)
HAVING salary_count > 0
