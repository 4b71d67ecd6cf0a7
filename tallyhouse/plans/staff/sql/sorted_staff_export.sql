SELECT row_number() OVER (ORDER BY sort_value NULLS LAST, empid) AS sort_position, *
FROM (SELECT empid, fullname, job, if(lower(job) = 'salesman', comm, salary) AS sort_value FROM employees)
