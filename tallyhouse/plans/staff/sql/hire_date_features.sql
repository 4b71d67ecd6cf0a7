SELECT empid, strftime(hiredate, '%Y-%m') AS hire_month, quarter(hiredate)::INTEGER AS hire_quarter,
       dayofyear(hiredate)::INTEGER AS day_of_year, (dayofweek(hiredate) + 1)::INTEGER AS day_of_week,
       strftime(hiredate, '%A %B %-d %Y') AS long_date, (as_of - hiredate)::INTEGER AS tenure_days,
       (sign(tenure_days) * (date_diff('month', earlier, later) - (day(later) < day(earlier))::INTEGER))::INTEGER
           AS tenure_months,
       trunc(tenure_months / 12)::INTEGER AS tenure_years, (hiredate + INTERVAL 5 YEAR)::DATE AS fifth_anniversary,
       last_day(last_day(hiredate) + 1) AS next_month_end
FROM (
    SELECT *, DATE '2025-05-03' AS as_of, least(hiredate, as_of) AS earlier, greatest(hiredate, as_of) AS later
    FROM employees
)
