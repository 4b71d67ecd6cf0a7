SELECT row_number() OVER (ORDER BY id) AS position, id AS empid, employees.empid IS NOT NULL AS found,
    fullname, job, salary
FROM (SELECT DISTINCT mgrid AS id FROM employees WHERE mgrid IS NOT NULL) AS asked
LEFT JOIN employees ON employees.empid = id
