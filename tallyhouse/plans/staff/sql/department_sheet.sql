SELECT 1 AS section, fullname AS label, empid::TEXT AS figure FROM employees WHERE deptid = 10
UNION ALL
SELECT 2, repeat('-', 20), repeat('-', 5)
UNION ALL
SELECT 3, 'Department ' || deptid, count(*)::TEXT FROM employees WHERE deptid IS NOT NULL GROUP BY deptid
