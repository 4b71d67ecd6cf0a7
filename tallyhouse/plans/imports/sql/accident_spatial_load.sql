WITH accidents AS (
    SELECT string_split(line, ',') AS f
    FROM (SELECT DISTINCT line FROM uploads WHERE feed = 'accidents' AND line_no > 1)
    WHERE len(f) = 19 AND regexp_full_match(f[1], '[0-9]{1,18}')
    QUALIFY count(*) OVER (PARTITION BY TRY_CAST(f[1] AS BIGINT)) = 1
), points AS (
    SELECT f, regexp_extract(replace(f[7], '''', ''), '^POINT\((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['x', 'y']) AS p
    FROM accidents
)
SELECT f[1]::BIGINT AS accident_id,
       if(regexp_full_match(f[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND f[2] >= '0001',
          try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), NULL) AS accident_timestamp,
       f[6] AS accident_severity,
       if(regexp_full_match(f[11], '[0-9]{1,9}'), TRY_CAST(f[11] AS INTEGER), NULL) AS casualty_count,
       f[7] AS latlong, TRY_CAST(p.x AS DOUBLE) AS latitude, TRY_CAST(p.y AS DOUBLE) AS longitude,
       regexp_replace(printf('POINT(%.12f %.12f)', latitude, longitude), '(\.\d+?)0*([ )])', '\1\2', 'g') AS point_text
FROM points
