from decimal import Decimal

from tests.examples import Example, records


def line(product_key, order_date, quantity, price, shipped=0, due=0):
    return "S", product_key, 1, order_date, shipped, due, None, quantity, price


PRODUCT_TABLES = {
    "crm_prd_info": records(
        "prd_key prd_nm prd_line",
        ("WC-SK-OAR", "Oar", "R"),
        ("WC-SK-FIN", "Fin", "R"),
        ("WC-SA-JIB", "Jib SLEEVE", "T"),
        ("NV-CH-MAP", "Map sleeve", None),
    ),
    "erp_px_cat": [
        ("WC_SK", "Watercraft", "Skiffs", "No"),
        ("WC_SA", "Watercraft", "Sails", "No"),
        ("NV_CH", "Navigation", "Charts", "No"),
    ],
}
SALES_TABLES = PRODUCT_TABLES | {
    "crm_sales_details": [
        line("OAR", 20120331, 2, 10),
        line("OAR", 20120401, 4, 5),
        line("OAR", 20130101, 1, 10),
        line("OAR", 20130101, 1, 10),
        line("FIN", 20130331, 2, 5),
        line("FIN", 20131231, 1, None),
        line("JIB", 20130601, 3, 1),
        line("???", 20130601, 1, 7),
        line("MAP", 20140101, 1, 9),
        line("MAP", 20130230, 1, 1000),
    ]
}
LARGE_AMOUNT_TABLES = PRODUCT_TABLES | {
    "crm_sales_details": [
        line("OAR", 20120101, 1, 1),
        line("OAR", 20130201, 10**9, 10**8),
    ]
}

EXAMPLES = [
    Example(
        "subcategory_sales_range",
        SALES_TABLES,
        [
            (None, 1, 7, 7, 7),
            ("Sails", 1, 3, 3, 1),
            ("Skiffs", 4, 10, 10, Decimal("8.33")),
        ],
    ),
    Example(
        "category_rolling_average",
        SALES_TABLES,
        [
            (1, 20, 20),
            (3, 30, 25),
            (4, 20, Decimal("23.33")),
            (6, 3, Decimal("17.67")),
            (12, None, Decimal("11.5")),
        ],
        columns="order_month sales rolling_avg",
        where="category = 'Watercraft'",
    ),
    Example(
        "category_rolling_average",
        LARGE_AMOUNT_TABLES,
        [(1,), (Decimal("50000000000000000.50"),)],
        "rolling_avg",
    ),
    Example(
        "subcategory_annual_growth",
        SALES_TABLES,
        [
            ("Charts", 2014, 9, 9, None, None, None),
            ("Sails", 2013, 3, 3, None, None, None),
            ("Skiffs", 2012, 40, 40, None, None, None),
            ("Skiffs", 2013, 30, 70, 40, -10, Decimal("-0.3")),
        ],
    ),
    Example(
        "subcategory_annual_growth",
        LARGE_AMOUNT_TABLES,
        [(None,), (10**17 - 1,)],
        "growth_factor",
    ),
    Example(
        "subcategory_month_pivot",
        SALES_TABLES,
        [(None, 0, 0, 1, 0), ("Sails", 0, 0, 1, 0), ("Skiffs", 2, 1, 0, 1)],
        "subcategory m01 m03 m06 m12",
    ),
    Example("unsold_subcategories", SALES_TABLES, [(1, "Charts")]),
    Example("subcategory_units_in_period", SALES_TABLES, [("Skiffs", 4, 8)]),
    Example("categories_without_product_line", SALES_TABLES, [(1, "Navigation")]),
    Example(
        "product_year_pivot",
        SALES_TABLES,
        [("Jib SLEEVE", 0, 3, 0), ("Map sleeve", 0, 0, 9)],
    ),
    Example(
        "top_products_per_category",
        SALES_TABLES,
        [("Watercraft", 1, 10, "Fin, Oar"), ("Watercraft", 2, 3, "Jib SLEEVE")],
    ),
    Example(
        "top_products_per_category",
        LARGE_AMOUNT_TABLES,
        [("Watercraft", 1, 10**17, "Oar")],
    ),
    Example(
        "product_line_average_price",
        SALES_TABLES,
        [(None, 7), ("Road", Decimal("8.33")), ("Touring", 1)],
        parameters={"year": 2013},
    ),
    Example(
        "overdue_order_lines",
        {
            "crm_sales_details": [
                line("A", 20140130, 1, 5, due=20140228),
                line("B", 20140129, 1, 5, shipped=20140302, due=20140201),
                line("C", 0, 1, 5, due=20140227),
                line(
                    "shipped that day", 20140130, 1, 5, shipped=20140301, due=20140201
                ),
                line("due that day", 20140130, 1, 5, due=20140301),
                line("never due", 20140130, 1, 5),
            ]
        },
        [("A", 1, True), ("B", 28, False), ("C", 2, False)],
        "sls_prd_key days_overdue is_recent",
    ),
    Example(
        "product_name_tidy",
        {
            "crm_prd_info": records(
                "prd_nm", ("Oar - Red -\tXL",), ("Tapered  fin",), (None,)
            )
        },
        [
            (None, None, None, None),
            ("Oar-Red-XL", "XL", True, True),
            ("Tapered  fin", None, False, True),
        ],
        "tidy_name size_label has_red_exact has_red_any_case",
    ),
]
