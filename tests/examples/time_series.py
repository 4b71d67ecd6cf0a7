from datetime import date, datetime

from tests.examples import Example, records

TERMS = {
    "legislator_terms": [
        ("A", date(1899, 6, 1), date(1900, 12, 31), "WY", "F"),
        ("A", date(1899, 6, 1), date(1899, 6, 29), "OH", None),
        ("B", date(1900, 1, 1), date(1901, 12, 30), "OH", "F"),
        ("B", date(1904, 12, 31), date(1904, 12, 31), "TX", "F"),
        ("C", date(1900, 3, 1), None, None, None),
        (None, date(1900, 3, 1), date(1900, 3, 2), "OH", "M"),
    ]
}
RETAIL_TABLES = {
    "retail_sales": [
        (date(2000, 1, 1), "Books", 30),
        (date(2000, 1, 1), "Books", 30),
        (date(2000, 3, 1), "Books", 20),
        (date(2002, 1, 1), "Books", None),
        (date(2003, 1, 1), "Books", 100),
        (date(2000, 1, 1), "Toys", 0),
        (date(2001, 1, 1), "Toys", 5),
        (date(2000, 1, 1), None, 999),
    ]
}
EVENTS = {
    "events": records(
        "event_id ts user_id event_type",
        (1, datetime(2024, 4, 28), 1, "purchase"),
        (2, datetime(2024, 4, 29), 1, "purchase"),
        (3, datetime(2024, 4, 30, 23, 50), 1, "error"),
        (4, datetime(2024, 4, 30, 23, 50), 1, "purchase"),
        (5, datetime(2024, 4, 1), 2, "error"),
        (6, datetime(2024, 4, 2), 2, "purchase"),
        (7, None, 2, "error"),
    )
}

EXAMPLES = [
    Example(
        "member_first_terms",
        TERMS,
        [
            ("A", date(1899, 6, 1), "OH"),
            ("B", date(1900, 1, 1), "OH"),
            ("C", date(1900, 3, 1), None),
        ],
    ),
    Example(
        "retention_by_entry_time",
        TERMS,
        [
            *[
                (*cohort, period, 1, 1, 1.0)
                for cohort in [("year", 1899), ("century", 19)]
                for period in (0, 1)
            ],
            *[(*cohort, 0, 2, 2, 1.0) for cohort in [("year", 1900), ("century", 20)]],
            *[(*cohort, 4, 2, 1, 0.5) for cohort in [("year", 1900), ("century", 20)]],
        ],
    ),
    Example(
        "retention_by_first_state",
        TERMS,
        [
            (None, 0, 1, 1, 1.0),
            ("OH", 0, 2, 2, 1.0),
            ("OH", 1, 2, 1, 0.5),
            ("OH", 4, 2, 1, 0.5),
        ],
    ),
    Example(
        "retention_by_gender",
        TERMS,
        [("F", 0, 2, 2, 1.0), ("F", 1, 2, 1, 0.5), ("F", 4, 2, 1, 0.5)],
    ),
    Example(
        "terms_at_quarter_ends",
        TERMS,
        [
            (None, None),
            ("A", None),
            ("B", date(1901, 9, 30)),
            ("B", date(1904, 12, 31)),
            ("C", None),
        ],
        columns="id_bioguide quarter_end",
        where="quarter_end IS NULL OR quarter_end > '1901-07-01'",
    ),
    Example(
        "members_in_office_daily",
        TERMS,
        [
            (date(1899, 6, 29), 2, 1),
            (date(1899, 6, 30), 1, 1),
            (date(1900, 3, 1), 2, 2),
            (date(1901, 12, 31), 0, 0),
        ],
        where="calendar_date IN ('1899-05-31', '1899-06-29', '1899-06-30', '1900-03-01', '1901-12-31')",
    ),
    Example(
        "calendar_dimension",
        TERMS,
        [
            (
                date(1900, 2, 28),
                1900,
                1,
                "February",
                28,
                "Wednesday",
                2,
                False,
                True,
                False,
                2,
            ),
            (
                date(1904, 2, 28),
                1904,
                1,
                "February",
                28,
                "Sunday",
                6,
                True,
                False,
                True,
                1,
            ),
        ],
        where="calendar_date IN ('1898-12-31', '1900-02-28', '1904-02-28', '1905-01-01')",
    ),
    Example("leap_year_friday_13ths", TERMS, [(1904, 1, "May")]),
    Example(
        "retail_yearly_trend",
        RETAIL_TABLES,
        [
            ("Books", 2000, 80, None, 80, None, 0.0),
            ("Books", 2002, None, 80, 80, None, None),
            ("Books", 2003, 100, None, 80, None, 25.0),
            ("Toys", 2000, 0, None, 0, None, None),
            ("Toys", 2001, 5, 0, 0, None, None),
        ],
    ),
    Example(
        "retail_shares",
        RETAIL_TABLES,
        [
            ("Books", date(2000, 1, 1), 60, 60, 80, 100.0, 75.0),
            ("Toys", date(2000, 1, 1), 0, 60, 0, 0.0, None),
        ],
        where="sales_month = '2000-01-01'",
    ),
    Example(
        "retail_month_over_month",
        RETAIL_TABLES,
        [
            (None, None, None),
            (date(2000, 1, 1), 60, -200 / 3),
            (date(2000, 3, 1), 20, None),
            (date(2002, 1, 1), None, None),
        ],
        columns="prev_month prev_month_sales pct_growth",
        where="kind_of_business = 'Books'",
    ),
    Example("purchase_streaks", EVENTS, [(1, 2), (2, 1)]),
    Example("currently_in_state", EVENTS, [(1, datetime(2024, 4, 30, 23, 50))]),
    Example(
        "interval_arithmetic",
        EVENTS,
        [
            (
                datetime(2024, 5, 1, 0, 5),
                datetime(2024, 2, 29, 23, 50),
                datetime(2024, 5, 2, 0, 52, 3, 456789),
            ),
            (None, None, None),
        ],
        columns="plus_15_minutes minus_2_months plus_day_micro",
        where="event_id IN (3, 7)",
    ),
]
