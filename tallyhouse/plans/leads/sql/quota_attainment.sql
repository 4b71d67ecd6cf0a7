WITH targets AS (
    SELECT f[1] AS sales_person,
           max(if(regexp_full_match(f[2], '\d{1,8}(\.\d\d?)?'), TRY_CAST(f[2] AS DECIMAL(10, 2)), NULL)) AS target_amt
    FROM (SELECT string_split(replace(line, chr(13), ''), ',') AS f FROM uploads WHERE feed = 'targets' AND line_no > 1)
    WHERE len(f) = 2 AND f[1] <> ''
    GROUP BY sales_person
)
SELECT sales_person, target_amt, count(sp_assigned) AS sale_count,
       coalesce(sum(sales_amt), 0)::DECIMAL(20, 2) AS total_sales,
       total_sales::DOUBLE / nullif(target_amt, 0)::DOUBLE AS attainment, sale_count = 0 AS no_sale
FROM targets LEFT JOIN lead_sales ON sp_assigned = sales_person
GROUP BY sales_person, target_amt
