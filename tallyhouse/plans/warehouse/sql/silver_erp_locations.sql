SELECT replace(cid, '-', '') AS cid,
       coalesce(MAP {'de': 'Germany', 'us': 'United States', 'usa': 'United States', 'unitedstates': 'United States',
                     'unitedkingdom': 'United Kingdom'}[lower(bare)], nullif(bare, ''), 'NA') AS cntry
FROM (SELECT cid, regexp_replace(cntry, '[ \r]', '', 'g') AS bare FROM erp_loc)
