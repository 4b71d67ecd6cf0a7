SELECT deptid, count(*) AS headcount, rank() OVER (ORDER BY headcount DESC) AS size_rank
FROM employees
WHERE deptid IS NOT NULL
GROUP BY deptid
HAVING headcount > 3
