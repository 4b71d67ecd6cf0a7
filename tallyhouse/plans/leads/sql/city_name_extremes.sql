SELECT extreme, city, length(city)::INTEGER AS name_length
FROM (
    SELECT 'shortest' AS extreme, min(city) AS city FROM leads
    WHERE length(city) = (SELECT min(length(city)) FROM leads)
    UNION ALL
    SELECT 'longest', min(city) FROM leads
    WHERE length(city) = (SELECT max(length(city)) FROM leads)
)
