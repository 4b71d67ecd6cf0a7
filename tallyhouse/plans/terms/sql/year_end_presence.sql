-- The difference of two yyyymmdd numbers holds the whole years between them above its last four digits.
WITH year_ends AS (
    SELECT make_date(unnest(generate_series(year(min(term_start)), year(max(term_end)))), 12, 31) AS year_end
    FROM legislator_terms
)
SELECT id_bioguide, first_term, term_start, term_end, year_end,
       (strftime(term_start, '%Y%m%d')::INTEGER - strftime(first_term, '%Y%m%d')::INTEGER) // 10000 AS period
FROM legislator_terms
JOIN {{member_first_terms}} USING (id_bioguide)
LEFT JOIN year_ends ON year_end BETWEEN term_start AND term_end
WHERE term_start IS NOT NULL
