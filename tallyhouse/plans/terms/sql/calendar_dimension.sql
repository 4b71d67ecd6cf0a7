SELECT calendar_date, year(calendar_date)::INTEGER AS calendar_year, quarter(calendar_date)::INTEGER AS quarter_no,
       monthname(calendar_date) AS month_name, day(calendar_date)::INTEGER AS day_of_month,
       dayname(calendar_date) AS day_name, (isodow(calendar_date) - 1)::INTEGER AS weekday_no,
       day_name IN ('Saturday', 'Sunday') AS is_weekend, day(calendar_date + 1) = 1 AS is_month_end,
       count(*) OVER years = 366 AS is_leap_year,
       (count(*) FILTER (day_of_month = 13 AND day_name = 'Friday') OVER years)::INTEGER AS friday_13ths
FROM (
    SELECT unnest(generate_series(make_date(year(min(term_start)), 1, 1), make_date(year(max(term_start)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM legislator_terms
)
WINDOW years AS (PARTITION BY year(calendar_date))
