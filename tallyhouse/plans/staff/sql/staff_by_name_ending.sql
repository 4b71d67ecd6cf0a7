SELECT row_number() OVER (ORDER BY name_ending NULLS FIRST, empid) AS sort_position, *
FROM (SELECT empid, fullname, right(fullname, 3) AS name_ending, salary FROM employees WHERE salary > 50000)
