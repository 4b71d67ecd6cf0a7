SELECT if(grouping(deptid) = 1, 'ALL DEPTS', deptid::TEXT) AS department, count(*) AS headcount,
       count(*) FILTER (salary <= 50000) AS up_to_50k, count(*) FILTER (salary > 50000) AS over_50k,
       sum(salary)::DECIMAL(20, 2) AS total_salary,
       100 * sum(salary)::DOUBLE / (SELECT nullif(sum(salary), 0)::DOUBLE FROM employees) AS pct_of_net,
       first(empid ORDER BY salary DESC, empid) FILTER (salary IS NOT NULL) AS top_empid
FROM employees
GROUP BY ROLLUP (deptid)
