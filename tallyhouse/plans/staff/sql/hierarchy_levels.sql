SELECT empid, fullname, mgrid, emp_level FROM employees JOIN {{reporting_chains}} USING (empid)
