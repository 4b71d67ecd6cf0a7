WITH verdicts AS (
    SELECT MAP {
        'email_dot_com': email ILIKE '%.com',
        'email_has_digit': email GLOB '*[0-9]*',
        'email_plain_local': contains(email, '@') AND split_part(email, '@', 1) SIMILAR TO '[[:alpha:]]+',
        'name_two_words': all_letters AND len(words) = 2,
        'name_many_words': all_letters AND len(words) >= 3,
        'name_capitalized': len(words) <= 2 AND list_bool_and([w SIMILAR TO '[[:upper:]][[:lower:]]+' FOR w IN words]),
        'name_special': fullname NOT SIMILAR TO '[[:alnum:] ]*',
        'name_ends_digit': rtrim(fullname, '0123456789') <> fullname,
        'name_vowel_edge': trim(fullname, 'aeiouAEIOU') <> fullname
    } AS fits
    FROM (
        SELECT *, string_split(fullname, ' ') AS words,
               list_bool_and([w SIMILAR TO '[[:alpha:]]+' FOR w IN words]) AS all_letters
        FROM employees
    )
)
SELECT rule_name, count(*) FILTER (fits[rule_name]) AS matched, count(*) FILTER (NOT fits[rule_name]) AS unmatched,
       count(fits) - matched - unmatched AS null_count
FROM unnest(['email_dot_com', 'email_has_digit', 'email_plain_local', 'name_two_words', 'name_many_words',
             'name_capitalized', 'name_special', 'name_ends_digit', 'name_vowel_edge']) AS rules (rule_name)
LEFT JOIN verdicts ON true
GROUP BY rule_name
