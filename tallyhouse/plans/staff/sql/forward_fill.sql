SELECT empid, deptid, comm, last_value(deptid IGNORE NULLS) OVER by_id AS filled_deptid,
       last_value(comm IGNORE NULLS) OVER by_id AS filled_comm
FROM employees
WINDOW by_id AS (ORDER BY empid)
