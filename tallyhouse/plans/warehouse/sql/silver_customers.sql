SELECT cust_id, cust_key, trim(cust_firstname, ' ') AS cust_firstname, trim(cust_lastname, ' ') AS cust_lastname,
       coalesce(MAP {'m': 'Married', 's': 'Single'}[lower(trim(cust_marital_status, ' '))], 'NA')
           AS cust_marital_status,
       coalesce(MAP {'f': 'Female', 'm': 'Male'}[lower(trim(cust_gender, ' '))], 'NA') AS cust_gender,
       cust_create_date
FROM (
    SELECT DISTINCT ON (cust_id) *
    FROM crm_cust_info
    WHERE cust_id <> 0
    ORDER BY cust_id, cust_create_date DESC NULLS LAST, cust_key DESC NULLS LAST, cust_firstname DESC NULLS LAST,
             cust_lastname DESC NULLS LAST, cust_marital_status DESC NULLS LAST, cust_gender DESC NULLS LAST
)
