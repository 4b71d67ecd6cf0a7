SELECT empid, root_empid, nullif(count(root_empid) OVER (PARTITION BY root_empid), 0) AS family_size,
       mgrid IS NULL AND EXISTS (FROM employees AS below WHERE below.mgrid = e.empid) AS is_boss
FROM employees AS e LEFT JOIN {{reporting_chains}} USING (empid)
