SELECT deptid, empid, fullname, salary,
       (row_number() OVER (PARTITION BY deptid ORDER BY salary DESC, empid))::INTEGER AS place
FROM employees
WHERE deptid IS NOT NULL AND salary IS NOT NULL
QUALIFY place <= 3
