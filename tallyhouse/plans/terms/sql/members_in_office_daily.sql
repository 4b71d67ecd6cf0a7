WITH terms AS (SELECT * FROM legislator_terms WHERE id_bioguide IS NOT NULL AND term_start <= term_end),
calendar AS (
    SELECT unnest(generate_series(min(term_start), max(term_end), INTERVAL 1 DAY))::DATE AS calendar_date FROM terms
),
served AS (
    SELECT id_bioguide, unnest(generate_series(term_start, term_end, INTERVAL 1 DAY))::DATE AS calendar_date FROM terms
)
SELECT calendar_date, count(id_bioguide) AS open_terms, count(DISTINCT id_bioguide) AS members
FROM calendar LEFT JOIN served USING (calendar_date)
GROUP BY calendar_date
