WITH days AS (
    SELECT unnest(generate_series(min(term_start), max(term_end), INTERVAL 1 DAY))::DATE AS quarter_end
    FROM legislator_terms
)
SELECT id_bioguide, term_start, term_end, quarter_end
FROM legislator_terms
LEFT JOIN (FROM days WHERE quarter(quarter_end) <> quarter(quarter_end + 1))
    ON quarter_end BETWEEN term_start AND term_end
