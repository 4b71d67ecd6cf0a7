SELECT empid, fullname, deptid, job, count(*) OVER (PARTITION BY job) AS job_count,
       count(deptid) OVER (PARTITION BY deptid) AS headcount
FROM employees
QUALIFY headcount > 1
