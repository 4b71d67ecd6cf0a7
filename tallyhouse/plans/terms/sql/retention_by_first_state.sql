SELECT first_state, period, cohort_size, count(*) AS cohort_retained, cohort_retained / cohort_size AS pct_retained
FROM (
    SELECT *, count(DISTINCT id_bioguide) OVER (PARTITION BY first_state) AS cohort_size
    FROM {{periods_in_office}} JOIN {{member_first_terms}} USING (id_bioguide, first_term)
)
GROUP BY first_state, period, cohort_size
