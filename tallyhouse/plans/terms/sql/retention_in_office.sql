SELECT period, cohort_size, count(*) AS cohort_retained, cohort_retained / cohort_size AS pct_retained
FROM (SELECT *, count(DISTINCT id_bioguide) OVER () AS cohort_size FROM {{periods_in_office}})
GROUP BY period, cohort_size
