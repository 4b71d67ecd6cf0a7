-- Every employee whose managers lead up to a top, with that top and the distance to it.
WITH RECURSIVE reached (empid, root_empid, emp_level) AS (
    SELECT empid, empid, 0 FROM employees WHERE mgrid IS NULL
    UNION ALL
    SELECT below.empid, root_empid, emp_level + 1 FROM reached JOIN employees AS below ON below.mgrid = reached.empid
)
FROM reached
