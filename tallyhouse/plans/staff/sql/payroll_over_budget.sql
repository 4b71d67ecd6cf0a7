SELECT deptid, empid, hiredate, salary,
       (sum(salary) OVER (PARTITION BY deptid ORDER BY hiredate, empid))::DECIMAL(20, 2) AS payroll
FROM employees
WHERE deptid IS NOT NULL AND hiredate IS NOT NULL
QUALIFY payroll > 500000
