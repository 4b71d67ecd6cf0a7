SELECT empid, lower(fullname) AS lower_name, ltrim(fullname, ' ')[1:3] AS first_three,
       string_split(rtrim(fullname, ' '), ' ')[-1] AS last_word, rpad(fullname, 15, '.') AS dotted_name,
       translate(fullname, 'aeiouAEIOU', '__________') AS masked_name, repeat('=', length(fullname)) AS underline,
       length(regexp_replace(masked_name, '[^A-Za-z]', '', 'g'))::INTEGER AS consonant_count,
       CASE WHEN fullname < job THEN -1 WHEN fullname = job THEN 0 WHEN fullname > job THEN 1 END AS name_vs_job,
       coalesce(list_position(['team lead', 'field engineer', 'salesman'], lower(job)), 0) AS job_place,
       if(fullname IS NULL, NULL, coalesce(
           TRY_CAST(regexp_extract(string_split(fullname, ' ')[-1], '^\s*([-+]?[0-9]*\.?[0-9]*)', 1) AS DOUBLE), 0
       )) AS number_in_name,
       if(job IS NULL, NULL, coalesce(list_position(['TEAM LEAD', 'FIELD ENGINEER', 'SALESMAN'], job), 0))
           AS exact_job_place,
       repeat('  ', job_place) || fullname AS indented_name,
       chr(65 + ((empid % 26 + 26) % 26)::INTEGER) AS filing_letter
FROM employees
