SELECT empid, fullname, mgrid, (SELECT m.fullname FROM employees AS m WHERE m.empid = e.mgrid) AS manager_name
FROM employees AS e
