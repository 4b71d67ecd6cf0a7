SELECT calendar_year, friday_13ths::BIGINT AS friday_13ths,
       string_agg(month_name, ', ' ORDER BY calendar_date) AS months
FROM {{calendar_dimension}}
WHERE is_leap_year AND day_of_month = 1 AND day_name = 'Sunday'
GROUP BY ALL
