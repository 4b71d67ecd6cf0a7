SELECT manager.empid AS manager_id, manager.fullname AS manager_name, count(*) AS report_count,
       string_agg(junior.fullname, ', ' ORDER BY junior.empid) AS juniors
FROM employees AS manager JOIN employees AS junior ON junior.mgrid = manager.empid
GROUP BY ALL
