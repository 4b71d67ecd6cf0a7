SELECT event_id, ts, ts::DATE AS event_date,
       ts + INTERVAL '15 minutes' AS plus_15_minutes,
       ts - INTERVAL '3 hours' AS minus_3_hours,
       ts - INTERVAL '2 months' AS minus_2_months,
       ts + INTERVAL '2 years 3 months' AS plus_year_month,
       ts + INTERVAL '2 days 4 hours 30 minutes' AS plus_day_minute,
       ts + INTERVAL '1 day 1 hour 2 minutes 3456789 microseconds' AS plus_day_micro
FROM events
