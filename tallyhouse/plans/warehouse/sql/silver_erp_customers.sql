SELECT if(cid ILIKE 'nas%', cid[4:], cid) AS cid,
       if(bdate > DATE '2025-05-03', NULL, bdate) AS bdate,
       coalesce(MAP {'f': 'Female', 'female': 'Female', 'm': 'Male', 'male': 'Male'}
                    [lower(trim(replace(gen, chr(13), ''), ' '))], 'NA') AS gen
FROM erp_cust
