SELECT * REPLACE (trim(replace(maintenance, chr(13), ''), ' ') AS maintenance) FROM erp_px_cat
