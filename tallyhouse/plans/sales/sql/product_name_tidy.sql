SELECT prd_id, prd_nm, regexp_replace(prd_nm, '[[:space:]]*-[[:space:]]*', '-', 'g') AS tidy_name,
       if(contains(tidy_name, '-'), string_split(tidy_name, '-')[-1], NULL) AS size_label,
       contains(prd_nm, 'Red') AS has_red_exact, contains(lower(prd_nm), 'red') AS has_red_any_case
FROM crm_prd_info
