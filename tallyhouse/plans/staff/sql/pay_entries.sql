-- One row for each usable entry of a pay history.
SELECT *
FROM (SELECT empid, fullname, unnest(salary_history, recursive := true) FROM employees)
WHERE change_date IS NOT NULL AND salary IS NOT NULL
