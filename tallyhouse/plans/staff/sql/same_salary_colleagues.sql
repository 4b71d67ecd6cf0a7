SELECT empid, deptid, salary, count(*) OVER (PARTITION BY deptid, salary) - 1 AS peer_count
FROM employees
WHERE deptid IS NOT NULL AND salary IS NOT NULL
QUALIFY peer_count > 0
