-- Quotients are cut after one extra digit by integer division, and then rounded. That avoids float error.
SELECT count(*) AS headcount,
       count(salary) AS salary_count,
       sum(salary)::DECIMAL(20, 2) AS total_salary,
       round((sum(salary) * 1000)::HUGEINT // nullif(salary_count, 0) * 0.001, 2)::DECIMAL(10, 2) AS avg_salary,
       min(salary) AS min_salary,
       max(salary) AS max_salary,
       (max_salary - min_salary)::DECIMAL(11, 2) AS salary_range
FROM employees
