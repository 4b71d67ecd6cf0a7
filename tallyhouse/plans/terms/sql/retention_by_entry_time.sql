WITH members AS (
    SELECT *, unnest(['year', 'century']) AS cohort_kind,
           unnest([year(first_term), year(first_term) // 100 + 1])::INTEGER AS cohort
    FROM {{periods_in_office}}
)
SELECT cohort_kind, cohort, period, cohort_size, count(*) AS cohort_retained,
       cohort_retained / cohort_size AS pct_retained
FROM (SELECT *, count(DISTINCT id_bioguide) OVER (PARTITION BY cohort_kind, cohort) AS cohort_size FROM members)
GROUP BY cohort_kind, cohort, period, cohort_size
