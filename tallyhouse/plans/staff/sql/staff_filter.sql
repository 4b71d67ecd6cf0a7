SELECT empid, fullname, job, salary, comm
FROM employees
WHERE salary < 20000
   OR comm BETWEEN 1000 AND 3000 AND email IS NOT NULL
   OR lower(job) NOT IN ('salesman', 'team lead') AND year(hiredate) = 2019
      AND (regexp_matches(fullname, '[iI]') OR job ILIKE '%er')
