from datetime import date, datetime
from decimal import Decimal

from tests.examples import Example, records

LEAD_TABLES = {
    "leads": records(
        "cust_id cust_name city lead_date",
        (1, "Acme", "Ulm", date(2021, 1, 10)),
        (2, "ACME", "Aue", date(2021, 1, 2)),
        (3, "Bolt", "Verona", None),
        (4, None, None, date(2021, 1, 10)),
    ),
    "lead_sales": records(
        "cust_name sp_assigned category order_date",
        ("acme", "Sam", "Envelopes", date(2021, 1, 9)),
        ("Acme", "Sam", "LETTERHEAD", date(2021, 1, 17)),
        ("Acme", "Sam", "Copy Paper", date(2021, 1, 18)),
        ("Bolt", "Sam", "envelopes", date(2021, 1, 9)),
        ("Bolt", "Sam", "Letterhead", None),
        ("Bolt", "Kim", "Letterhead", None),
        ("cog", "Kim", "copy paper", None),
        ("Cog", "Kim", "Copy Paper", None),
        ("COG", "Kim", None, None),
    ),
}
ORDER_TABLES = {
    "orders": [
        (1, 7, "P", 10.005, datetime(2000, 1, 1), "HIGH"),
        (2, 7, "P", 2.5, datetime(1999, 12, 31, 23, 59), "HIGH"),
        (3, 7, "F", None, datetime(2001, 1, 1), "LOW"),
        (4, None, "P", -0.004, None, "LOW"),
    ],
    "lineitem": records(
        "l_orderkey l_partkey l_suppkey l_quantity",
        (1, 5, 2, 3.0),
        (1, 2, 5, 3.0),
        (1, 5, 2, float("nan")),
        (3, 9, 9, 1.0),
        (3, 9, None, 1.0),
    ),
    "customer": records("c_custkey c_name", (7, "Acme"), (8, None)),
    "supplier": records("s_suppkey s_name", (1, "Acme"), (2, "acme"), (3, None)),
}

EXAMPLES = [
    Example(
        "city_name_extremes",
        LEAD_TABLES,
        [("longest", "Verona", 6), ("shortest", "Aue", 3)],
    ),
    Example(
        "city_vowel_edges",
        LEAD_TABLES,
        [("Aue", True, True), ("Ulm", True, False), ("Verona", False, True)],
    ),
    Example("single_category_buyers", LEAD_TABLES, [("cog", "Cog", 2)]),
    Example("salespeople_with_dual_buyers", LEAD_TABLES, [("Sam", 2)]),
    Example(
        "quick_conversions",
        LEAD_TABLES,
        [(1, -1), (1, 7), (2, 7)],
        "cust_id days_after",
    ),
    Example("trading_partner_names", ORDER_TABLES, [(None,), ("Acme",), ("acme",)]),
    Example("orders_without_lines", ORDER_TABLES, [(2,), (4,)], "o_orderkey"),
    Example("unordered_pair_dedupe", ORDER_TABLES, [(2, 5, 3.0, 3), (9, 9, 1.0, 1)]),
    Example(
        "reopen_recent_orders",
        ORDER_TABLES,
        [(1, "O", None), (2, "P", "HIGH"), (3, "F", "LOW"), (4, "P", "LOW")],
        "o_orderkey o_orderstatus o_orderpriority",
    ),
    Example(
        "migrate_order_columns",
        ORDER_TABLES,
        [
            (1, Decimal("10.01"), date(2000, 1, 1)),
            (2, Decimal("2.50"), date(1999, 12, 31)),
            (3, None, date(2001, 1, 1)),
            (4, 0, None),
        ],
        "orderkey totalprice orderdate",
    ),
]
