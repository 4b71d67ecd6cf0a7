import math
from datetime import date
from decimal import Decimal

from tests.examples import Example, records

STAFF_TABLES = {
    "employees": records(
        "empid fullname email job deptid salary comm hiredate mgrid",
        (
            1,
            "Ann Lee",
            "ann@x.COM",
            "TEAM LEAD",
            10,
            Decimal(59_000),
            None,
            date(2012, 2, 29),
            None,
        ),
        (
            2,
            "Bo 7",
            "b2@x.org",
            "salesman",
            10,
            Decimal(50_000),
            Decimal(3000),
            date(2012, 2, 29),
            1,
        ),
        (
            3,
            "Émile de Ru",
            None,
            "Baker",
            10,
            Decimal(59_000),
            Decimal(0),
            date(2019, 12, 31),
            1,
        ),
        (5, None, None, None, 10, None, None, date(2021, 1, 1), 3),
        (6, "", None, "Baker", None, Decimal(44_875), None, None, 99),
        (27, "Ida", None, "SALESMAN", 20, Decimal(20_000), None, None, 27),
    )
}

EXAMPLES = [
    Example(
        "department_colleagues",
        STAFF_TABLES,
        [(1, 1, 4), (2, 1, 4), (3, 2, 4), (5, 1, 4)],
        "empid job_count headcount",
    ),
    Example("large_departments", STAFF_TABLES, [(10, 4, 1)]),
    Example("large_departments", STAFF_TABLES, [], parameters={"more_than": 4}),
    Example(
        "top_earners_per_department",
        STAFF_TABLES,
        [(1, 1), (3, 2), (2, 3), (27, 1)],
        "empid place",
    ),
    Example(
        "payroll_over_budget",
        STAFF_TABLES,
        [(3, 168_000), (5, 168_000)],
        "empid payroll",
        parameters={"budget": 109_000},
    ),
    Example(
        "department_sheet",
        STAFF_TABLES,
        [
            (1, "Ida", "27"),
            (2, "-" * 20, "-----"),
            (3, "Department 10", "4"),
            (3, "Department 20", "1"),
        ],
        parameters={"deptid": 20},
    ),
    Example(
        "contact_pattern_profile",
        STAFF_TABLES,
        [
            ("email_dot_com", 1, 1, 4),
            ("email_has_digit", 1, 1, 4),
            ("email_plain_local", 1, 1, 4),
            ("name_two_words", 1, 4, 1),
            ("name_many_words", 0, 5, 1),
            ("name_capitalized", 2, 3, 1),
            ("name_special", 1, 4, 1),
            ("name_ends_digit", 1, 4, 1),
            ("name_vowel_edge", 3, 2, 1),
        ],
    ),
    Example(
        "employee_null_profile",
        STAFF_TABLES,
        [("comm", 7, 6, 4, 1)],
        where="column_name = 'comm'",
    ),
    Example(
        "name_text_features",
        STAFF_TABLES,
        [
            (
                3,
                "Émile de Ru-Baker",
                "ÉMILE DE RU",
                "Émile",
                " Ru",
                "SQLSÉmile de Ru",
                "Éied u",
                5,
                4,
                12,
                201,
            ),
            (5, "", *[None] * 9),
            (6, "-Baker", "", "", "", "SQL" * 5, "", 0, 0, 0, 0),
        ],
        """empid label upper_name first_word last_three padded_name odd_chars e_position vowel_count byte_length
        first_code""",
        where="empid IN (3, 5, 6)",
    ),
    Example(
        "name_edit_features",
        STAFF_TABLES,
        [
            (2, "B_ 7", 1, -1, 3, 0, 7.0, "      Bo 7", "C"),
            (5, None, None, None, 0, None, None, None, "F"),
            (27, "_d_", 1, -1, 3, 3, 0.0, "      Ida", "B"),
        ],
        """empid masked_name consonant_count name_vs_job job_place exact_job_place number_in_name indented_name
        filing_letter""",
        where="empid IN (2, 5, 27)",
    ),
    Example(
        "pay_number_features",
        STAFF_TABLES,
        [
            (0, 0, 0, 0, 0, 0, 0, 0.0, None, math.pi / 2, 50_000, "50,000.00"),
            (
                -1,
                -5,
                -6,
                Decimal("-5.13"),
                Decimal("-5.12"),
                -1,
                -2,
                None,
                None,
                None,
                None,
                "44,875.00",
            ),
        ],
        "x_sign x_ceil x_floor x_rounded x_truncated quotient remainder x_sqrt x_ln x_acos higher_pay salary_text",
        where="empid IN (2, 6)",
    ),
    Example(
        "pay_angle_features",
        STAFF_TABLES,
        [(1, 81.0, 2.0, None, 1 / math.tan(9), None), (2, 0.0, None, 0.0, None, 3000)],
        "empid x_squared x_log3 x_asin x_cot lower_pay",
        where="empid < 3",
    ),
    Example(
        "hire_date_features",
        STAFF_TABLES,
        [
            (
                1,
                "2012-02",
                1,
                60,
                4,
                "Wednesday February 29 2012",
                4812,
                158,
                13,
                date(2017, 2, 28),
                date(2012, 3, 31),
            ),
            (6, *[None] * 10),
        ],
        where="empid IN (1, 6)",
    ),
    Example("staff_filter", STAFF_TABLES, [(2,), (3,)], "empid"),
    Example(
        "staff_by_name_ending",
        STAFF_TABLES,
        [(1, 3, " Ru"), (2, 1, "Lee")],
        "sort_position empid name_ending",
    ),
    Example(
        "sorted_staff_export",
        STAFF_TABLES,
        [
            (1, 2, "Bo 7"),
            (2, 6, ""),
            (3, 1, "Ann Lee"),
            (4, 3, "Émile de Ru"),
            (5, 5, None),
            (6, 27, "Ida"),
        ],
        "sort_position empid fullname",
    ),
    Example(
        "hiring_calendar",
        STAFF_TABLES,
        [
            (2012, 2, 1, "Ann Lee"),
            (2012, 2, 2, "Bo 7"),
            (2019, 12, 3, "Émile de Ru"),
            (2020, 12, None, "**NONE**"),
        ],
        where="empid IS NOT NULL OR year_hired * 100 + month_hired >= 202012",
    ),
    Example(
        "forward_fill",
        STAFF_TABLES,
        [(1, 10, None), (2, 10, 3000), (3, 10, 0), (5, 10, 0), (6, 10, 0), (27, 20, 0)],
        "empid filled_deptid filled_comm",
    ),
    Example(
        "employees_by_ids",
        STAFF_TABLES,
        [
            (1, 5, True, None),
            (2, 4, False, None),
            (3, 27, True, "Ida"),
            (4, 5, True, None),
        ],
        "position empid found fullname",
        parameters={"ids": ("5", "4", "27", "5")},
    ),
    Example(
        "employees_by_ids",
        STAFF_TABLES,
        [(1, 27), (2, 4)],
        "position empid",
        parameters={"ids": "27,4"},
    ),
    Example("employees_by_ids", STAFF_TABLES, [], parameters={"ids": ()}),
    Example(
        "employees_by_ids",
        STAFF_TABLES,
        [(1, 1, True), (2, 3, True), (3, 27, True), (4, 99, False)],
        "position empid found",
    ),
    Example(
        "salary_summary",
        STAFF_TABLES,
        [(6, 5, 232_875, 46_575, 20_000, 59_000, 39_000)],
    ),
    Example(
        "department_payroll_rollup",
        STAFF_TABLES,
        [
            (None, 1, 1, 0, 44_875, 6),
            ("10", 4, 1, 2, 168_000, 1),
            ("20", 1, 1, 0, 20_000, 27),
            ("ALL DEPTS", 6, 3, 2, 232_875, 1),
        ],
        "department headcount up_to_50k over_50k total_salary top_empid",
    ),
    Example("nth_highest_salary", STAFF_TABLES, [(3, 44_875)]),
    Example(
        "payroll_running_total",
        STAFF_TABLES,
        [
            (1, 109_000, 0),
            (2, 109_000, -9000),
            (3, 168_000, 9000),
            (5, 168_000, None),
            (6, None, 0),
            (27, None, -24_875),
        ],
        "empid running_total salary_step",
    ),
    Example(
        "hierarchy_levels",
        STAFF_TABLES,
        [(1, 0), (2, 1), (3, 1), (5, 2)],
        "empid emp_level",
    ),
    Example(
        "direct_reports",
        STAFF_TABLES,
        [
            (1, "Ann Lee", 2, "Bo 7, Émile de Ru"),
            (3, "Émile de Ru", 1, None),
            (27, "Ida", 1, "Ida"),
        ],
    ),
    Example(
        "employee_managers",
        STAFF_TABLES,
        [
            (1, None),
            (2, "Ann Lee"),
            (3, "Ann Lee"),
            (5, "Émile de Ru"),
            (6, None),
            (27, "Ida"),
        ],
        "empid manager_name",
    ),
]
