SELECT empid, concat_ws('-', fullname, job) AS label, upper(fullname) AS upper_name,
       string_split(fullname, ' ')[1] AS first_word, right(fullname, 3) AS last_three,
       lpad(fullname, 15, 'SQL') AS padded_name,
       if(fullname = '', '', list_aggregate(list_reverse(letters), 'string_agg', '')) AS reversed_name,
       'Su' || fullname[3:] AS spliced_name,
       if(fullname = '', '', list_aggregate(letters[1:len(letters):2], 'string_agg', '')) AS odd_chars,
       instr(replace(fullname, 'E', 'e'), 'e')::INTEGER AS e_position,
       len([1 FOR letter IN letters IF contains('aeiouAEIOU', letter)])::INTEGER AS vowel_count,
       strlen(fullname)::INTEGER AS byte_length, if(fullname = '', 0, unicode(fullname)) AS first_code
FROM (SELECT *, regexp_extract_all(fullname, '(?s).') AS letters FROM employees)
