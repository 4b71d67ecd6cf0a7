-- Each member's distinct periods in office.
SELECT DISTINCT id_bioguide, first_term, coalesce(year(year_end) - year(first_term), 0)::INTEGER AS period
FROM {{year_end_presence}}
