SELECT id_bioguide, term_start, term_end,
       (term_end - term_start)::INTEGER AS duration_days,
       (date_diff('month', as_of, term_end) - (day(term_end) < day(as_of))::INTEGER)::INTEGER AS months_left
FROM (SELECT *, DATE '2024-12-31' AS as_of FROM legislator_terms)
WHERE as_of BETWEEN term_start AND term_end AND months_left < 3
