WITH staff AS (SELECT list_value(UNPACK(COLUMNS(*)::TEXT)) AS cells FROM employees)
SELECT column_name, column_position, count(cells) AS row_count,
       count(cells) FILTER (cells[column_position] IS NULL) AS null_count,
       count(cells) FILTER (upper(cells[column_position]) = marker) AS marker_count
FROM (VALUES ('empid', 1, '0'), ('fullname', 2, 'NA'), ('email', 3, 'NA'), ('job', 4, 'NA'), ('deptid', 5, '0'),
             ('salary', 6, '0.00'), ('comm', 7, '0.00'), ('hiredate', 8, NULL), ('mgrid', 9, '0'),
             ('salary_history', 10, NULL))
    AS listed (column_name, column_position, marker)
LEFT JOIN staff ON true
GROUP BY column_name, column_position
