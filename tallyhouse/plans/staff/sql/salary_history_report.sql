-- Quotients are cut after one extra digit by integer division, and then rounded. That avoids float error.
WITH steps AS (
    SELECT *, (salary * 100)::HUGEINT AS cents, lag(cents) OVER history AS cents_before,
           lag(change_date) OVER history AS date_before
    FROM {{pay_entries}}
    WINDOW history AS (PARTITION BY empid ORDER BY change_date, salary)
)
SELECT empid, last(salary ORDER BY change_date, salary) AS latest_salary,
       count(*) FILTER (lower(promotion) = 'yes') AS count_promo,
       max(round((cents - cents_before) * 100000 // nullif(cents_before, 0) * 0.001, 2))::DECIMAL(16, 2)
           AS max_salary_growth,
       if(bool_or(cents < cents_before), 'N', 'Y') AS never_decreased,
       avg(date_diff('month', date_before, change_date) - (day(change_date) < day(date_before))::INTEGER)
           AS avg_months_between_changes,
       rank() OVER (
           ORDER BY last(cents ORDER BY change_date, salary) * 1_000_000_000_000_000_000_000_000
                        // nullif(first(cents ORDER BY change_date, salary DESC), 0) DESC NULLS LAST,
                    min(change_date)
       ) AS rnk_by_growth
FROM steps
GROUP BY empid
