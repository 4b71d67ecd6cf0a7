WITH departments AS (
    SELECT deptid, sum(salary) AS payroll, nullif(count(salary), 0) AS paid
    FROM employees
    WHERE deptid IS NOT NULL
    GROUP BY deptid
)
SELECT e.empid, (e.salary * paid - payroll)::DOUBLE / paid AS diff_from_dept_avg,
       coalesce(e.salary * count(e.salary) OVER () > sum(e.salary) OVER (), false) AS above_firm_avg,
       coalesce(e.salary < manager.salary, false) AS below_manager,
       coalesce(e.salary * paid < payroll, false)
           AND EXISTS (FROM departments AS other WHERE e.salary * other.paid > other.payroll)
           AS low_here_high_elsewhere,
       coalesce(e.salary > ALL (SELECT salary FROM employees WHERE deptid = 2), false) AS above_all_dept2
FROM employees AS e
LEFT JOIN departments USING (deptid)
LEFT JOIN employees AS manager ON manager.empid = e.mgrid
