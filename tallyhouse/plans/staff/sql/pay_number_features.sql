SELECT empid, sign(x)::INTEGER AS x_sign, ceil(x)::BIGINT AS x_ceil, floor(x)::BIGINT AS x_floor,
       round(x, 2)::DECIMAL(10, 2) AS x_rounded, (trunc(x * 100) * 0.01)::DECIMAL(10, 2) AS x_truncated,
       trunc(x_floor / 4)::BIGINT AS quotient, x_floor - 4 * quotient AS remainder,
       CASE WHEN x >= 0 THEN sqrt(x) END AS x_sqrt, CASE WHEN x > 0 THEN ln(x) END AS x_ln,
       CASE WHEN x > 0 THEN log2(x) END AS x_log2, CASE WHEN abs(x) <= 1 THEN acos(x) END AS x_acos, sin(x) AS x_sin,
       CASE WHEN salary >= comm THEN salary WHEN salary < comm THEN comm END AS higher_pay,
       format('{:,.2f}', salary::DOUBLE) AS salary_text
FROM (SELECT *, (salary - 50000) * 0.001 AS x FROM employees)
