SELECT empid, salary, row_number() OVER (ORDER BY salary NULLS FIRST, empid) AS row_no,
       rank() OVER by_salary AS rank_with_gaps, dense_rank() OVER by_salary AS rank_without_gaps
FROM employees
WINDOW by_salary AS (ORDER BY salary NULLS FIRST)
