SELECT empid, abs(x) AS x_abs, x * x AS x_squared, if(isfinite(exp(x)), exp(x), NULL) AS x_exp,
       CASE WHEN x > 0 THEN log10(x) END AS x_log10, cos(x) AS x_cos, tan(x) AS x_tan, 1 / nullif(tan(x), 0) AS x_cot,
       CASE WHEN abs(x) <= 1 THEN asin(x) END AS x_asin, atan(x) * 180 / pi() AS x_atan_degrees,
       x * pi() / 180 AS x_as_radians, atan2(comm, salary) AS commission_angle,
       CASE WHEN salary <= comm THEN salary WHEN salary > comm THEN comm END AS lower_pay,
       CASE WHEN x > 0 THEN ln(x) / ln(3) END AS x_log3
FROM (SELECT *, ((salary - 50000) * 0.001)::DOUBLE AS x FROM employees)
