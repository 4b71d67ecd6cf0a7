WITH members AS (
    SELECT id_bioguide, max(gender) AS gender
    FROM legislator_terms
    WHERE term_start IS NOT NULL AND gender IS NOT NULL
    GROUP BY id_bioguide
)
SELECT gender, period, cohort_size, count(*) AS cohort_retained, cohort_retained / cohort_size AS pct_retained
FROM (
    SELECT *, count(DISTINCT id_bioguide) OVER (PARTITION BY gender) AS cohort_size
    FROM {{periods_in_office}} JOIN members USING (id_bioguide)
)
GROUP BY gender, period, cohort_size
