SELECT period, cohort_size, count(DISTINCT id_bioguide) AS cohort_retained,
       cohort_retained / cohort_size AS pct_retained
FROM (SELECT *, count(DISTINCT id_bioguide) OVER () AS cohort_size FROM {{year_end_presence}})
GROUP BY period, cohort_size
