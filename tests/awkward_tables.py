"""Generate small edge-case input tables with nulls, ties, duplicates, boundary values and malformed records.

All data is synthetic, including the names, addresses and corrupted lines.
"""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal

from tests.support import make_upload_rows

NAN = float("nan")
INT_MAX = 2**31 - 1
NAMES = [
    *[
        "Ann Lee",
        "ann lee",
        " Ann",
        "Ann ",
        "",
        "Émile Ørn",
        "Ida van Oos",
        "R2 D2",
        "NA",
        "x 12.5kg",
    ],
    *['a,"b"', "🙂e", "O\tK", "Una\n", "back\\slash", "\\N", "two\r\nlines"],
]
PRODUCT_NUMBERS = ["P1", "P2", "P3", "p1", "", "P4 "]
CUSTOMER_NUMBERS = ["K1", "K2", "K3", "k1", "K4", ""]
DATES = [
    date.fromisoformat(day)
    for day in "2011-02-28 2012-02-29 2013-02-28 2013-03-01 2019-12-31 2026-05-02".split()
]
INTEGER_DATES = [
    *[
        20110101,
        20111231,
        20120229,
        20120630,
        20130228,
        20130301,
        20131005,
        20131231,
        20140130,
        20140301,
        20140302,
    ],
    *[20130229, 20131301, 20130100, 20130431, 0, -20130101, 2013011, 201301011],
]
AMOUNTS = list(
    map(
        Decimal,
        "0 0.01 -0.05 250 250 1000 3000 19999.99 49000 49995 50000 50005 99999999.99".split(),
    )
)

Tables = dict[str, list[tuple]]


class RowGenerator(random.Random):
    """Generates rows by sampling each column from a small set of values, so ties and join matches are common."""

    def value(self, values: Sequence):
        """Return a random item from `values`, or occasionally None."""
        return None if self.random() < 0.12 else self.choice(values)

    def rows(self, count: int, **columns: Sequence) -> list[tuple]:
        """Generate `count` random rows, then append duplicates of some of them."""
        sampled_rows = [tuple(map(self.value, columns.values())) for _ in range(count)]
        return sampled_rows + self.choices(sampled_rows, k=count // 5)

    def keyed_rows(self, keys: Iterable[int], **columns: Sequence) -> list[tuple]:
        """Generate one row for each item in `keys`, with the key as the first column."""
        return [(key, *map(self.value, columns.values())) for key in keys]

    def csv_feed(
        self, feed: str, count: int, *columns: Sequence, ending: str = "\r"
    ) -> list[tuple]:
        """Generate upload rows for two CSV files with some blank, truncated, extra-field and duplicate lines."""
        lines = [
            ",".join(str(self.choice(values)) for values in columns)
            for _ in range(count)
        ]
        lines = [
            self.choices(
                [line, "", line[: len(line) // 2], f"{line},extra"], [12, 1, 1, 1]
            )[0]
            for line in lines
        ]
        lines = [line + ending for line in lines + lines[:3]]
        return make_upload_rows(feed, "header", *lines[:5]) + make_upload_rows(
            feed, "header", *lines[5:], "", file="b"
        )

    def documents(self, count: int, **fields: Sequence) -> list[dict]:
        """Generate JSON objects with some null or missing fields."""
        return [
            {
                name: self.choice([*values, *values, None])
                for name, values in fields.items()
                if self.random() < 0.9
            }
            for _ in range(count)
        ]

    def json_feed(self, feed: str, values: list) -> list[tuple]:
        """Generate upload rows with one JSON line per value, followed by duplicate, padded and malformed lines."""
        lines = [
            json.dumps(value, ensure_ascii=self.random() < 0.5) for value in values
        ]
        wrong_type = "{}" if isinstance(values[0], list) else f"[{lines[0]}]"
        truncated = [lines[0][:-1], lines[1][: len(lines[1]) // 2]]
        suffixed = [lines[2] + suffix for suffix in (" x", ', "more": 1', "}")]
        return make_upload_rows(
            feed,
            *lines,
            lines[0],
            f" {lines[1]}\r",
            *truncated,
            *suffixed,
            wrong_type,
            "",
            "null",
            "7",
        )


def generate_edge_case_tables(seed: int) -> Tables:
    """Generate rows for every input table, keyed by table name."""
    draw = RowGenerator(seed)
    tables = {"uploads": _generate_csv_feeds(draw) + _generate_json_feeds(draw)}
    for generate_tables in (
        _generate_warehouse_tables,
        _generate_lead_tables,
        _generate_retail_tables,
        _generate_term_tables,
        _generate_staff_tables,
        _generate_order_tables,
        _generate_event_tables,
    ):
        tables |= generate_tables(draw)
    return tables


def _generate_warehouse_tables(draw: RowGenerator) -> Tables:
    timestamps = [
        datetime(2010, 1, 1),
        datetime(2012, 2, 29),
        datetime(2012, 2, 29, 9),
        datetime(2013, 3, 1, 23, 59),
    ]
    product_keys = [
        f"{category}-{number}"
        for category in ("AA-BB", "AA-CC", "ZZ-ZZ")
        for number in PRODUCT_NUMBERS
    ]
    integers = [0, 1, 2, 3, 5, 6, 10, -5, -1, 1_000_000]
    order_lines = draw.rows(
        400,
        sls_ord_num=["S1", "S2", "S2 ", ""],
        sls_prd_key=[*PRODUCT_NUMBERS, "P9"],
        sls_cust_id=range(14),
        sls_order_dt=INTEGER_DATES,
        sls_ship_dt=INTEGER_DATES,
        sls_due_dt=INTEGER_DATES,
        sls_sales=integers,
        sls_quantity=integers,
        sls_price=integers,
    )
    return {
        "crm_cust_info": draw.rows(
            60,
            cust_id=range(12),
            cust_key=CUSTOMER_NUMBERS,
            cust_firstname=NAMES,
            cust_lastname=NAMES,
            cust_marital_status=["M", " s ", "x", ""],
            cust_gender=["F", "m ", "M\t"],
            cust_create_date=DATES,
        ),
        "crm_prd_info": draw.rows(
            90,
            prd_id=range(6),
            prd_key=[*product_keys, "AA", "AA-BB-UNSOLD"],
            prd_nm=[
                "Long Sleeve - Red",
                "SLEEVE -\tred- L",
                "Tapered",
                "Cap  Red",
                "a - - b",
                "-",
                "",
                "na",
            ],
            prd_cost=[0, -1, 7],
            prd_line=["M", "r ", "T", "?"],
            prd_start_dt=timestamps,
            prd_end_date=timestamps,
        ),
        "crm_sales_details": [
            *order_lines,
            ("S9", "P1", 1, 20130301, 0, 0, INT_MAX, 2, -INT_MAX - 1),
        ],
        "erp_cust": draw.rows(
            14,
            cid=["K1", "NASK1", "nasK2", "NASNASK3", "NAS", ""],
            bdate=DATES,
            gen=["F\r", " male \r", "\rM", "", "x"],
        ),
        "erp_loc": draw.rows(
            14,
            cid=["K-1", "K--2", "K3", "-"],
            cntry=["DE\r", "u s a", "United Kingdom\r", " \r", "Île Bleue", "Austria"],
        ),
        "erp_px_cat": draw.rows(
            8,
            id=["AA_BB", "AA_CC", "QQ_QQ", ""],
            cat=["Gear", "Wear"],
            subcat=["Hats", "Maps", "Oars"],
            maintenance=["Yes\r", " No"],
        ),
    }


def _generate_lead_tables(draw: RowGenerator) -> Tables:
    customer_names = [
        "Acme",
        "ACME",
        "acme ",
        "Café",
        "CAFÉ",
        "Bolt",
        "Cog",
        "Dyno",
        "",
    ]
    salespeople = ["Sam", "sam", "Kim", "Lou"]
    dates = [
        date(2021, 1, 1),
        date(2021, 1, 8),
        date(2021, 1, 9),
        date(2021, 3, 31),
        date(2022, 1, 5),
    ]
    leads = draw.rows(
        30,
        cust_id=range(9),
        cust_name=customer_names,
        sector=["Law"],
        city=["Ely", "Ayr", "Io", ""],
        state=["N", "ALL STATES"],
        postal_code=[1],
        region=["E", "W"],
        sp_assigned=salespeople,
        lead_date=dates,
    )
    sales = draw.rows(
        80,
        cust_id=[1],
        cust_name=customer_names,
        sp_assigned=salespeople,
        category=["Envelopes", "LETTERHEAD", "copy paper", "Copy Paper "],
        order_date=dates,
        sales_amt=AMOUNTS,
    )
    sales += [
        (1, "Loyal", "Sam", "Copy Paper", None, None),
        (1, "Acme", "Sam", "Pens", date(2023, 7, 1), None),
    ]
    return {"leads": leads, "lead_sales": sales}


def _generate_retail_tables(draw: RowGenerator) -> Tables:
    months = [
        date(year, *month_day)
        for year in (1992, 1993, 1994, 1996, 2019)
        for month_day in ((1, 1), (2, 9), (12, 1))
    ]
    sales = draw.rows(
        150,
        sales_month=[*months, date(2019, 12, 2)],
        kind_of_business=[
            "Women's clothing stores",
            "Men's clothing stores",
            "Toys",
            "",
        ],
        sales=[0, 0, 5, -5, 70],
    )
    return {"retail_sales": sales}


def _generate_term_tables(draw: RowGenerator) -> Tables:
    dates = [
        *[
            date(1899, 12, 31),
            date(1900, 1, 1),
            date(1904, 2, 29),
            date(1905, 2, 28),
            date(1905, 3, 1),
        ],
        *[date(1905, 12, 30), date(1905, 12, 31), date(1911, 6, 1)],
    ]
    terms = draw.rows(
        70,
        id_bioguide="ABCDEFGHIJKLMNOPab",
        term_start=dates,
        term_end=dates,
        state=["AK", "ZZ", ""],
        gender="FMf",
    )
    return {"legislator_terms": terms}


def _generate_staff_tables(draw: RowGenerator) -> Tables:
    def generate_salary_history() -> list[tuple | None]:
        entries = draw.rows(
            draw.randrange(1, 8),
            change_date=[*DATES, date(2012, 1, 31)],
            salary=AMOUNTS[:-1],
            promotion=["Yes", "yes", "No", "Yes "],
        )
        return [None if draw.random() < 0.05 else entry for entry in entries]

    employees = draw.keyed_rows(
        range(-3, 140),
        fullname=NAMES,
        email=["a@b.example.COM", "a1@b.example", "a@b.com\n", "@", ""],
        job=["SALESMAN", "salesman", "Salesman ", "Team Lead", "Welder", ""],
        deptid=[-1, 0, 1, 1, 1, 2, 10, *range(20, 26)],
        salary=AMOUNTS,
        comm=AMOUNTS,
        hiredate=DATES,
        mgrid=range(-5, 40),
        salary_history=[[], *(generate_salary_history() for _ in range(60))],
    )
    return {"employees": employees}


def _generate_order_tables(draw: RowGenerator) -> Tables:
    timestamps = [
        datetime(1998, 12, 31, 23, 59, 59),
        datetime(1999, 1, 1),
        datetime(2000, 1, 1),
        datetime(2001, 1, 1),
    ]
    return {
        "orders": draw.keyed_rows(
            range(0, 160, 2),
            o_custkey=range(16),
            o_orderstatus=["P", "F", "p"],
            o_totalprice=[NAN, 0.0, -1.5, 9.25, 9.25, 1e9],
            o_orderdate=timestamps,
            o_orderpriority=["1-URGENT"],
        ),
        "lineitem": draw.keyed_rows(
            draw.choices(range(170), k=200),
            l_partkey=range(6),
            l_suppkey=range(6),
            l_linenumber=[1, 2],
            l_quantity=[NAN, 1.0, 2.0],
            l_extendedprice=[1.0],
            l_discount=[1.0],
            l_tax=[1.0],
            l_returnflag=["N"],
            l_linestatus=["O"],
            l_shipdate=timestamps,
        ),
        "customer": draw.keyed_rows(
            range(1, 20),
            c_name=NAMES,
            c_nationkey=range(5),
            c_acctbal=[NAN, 1999.99, 2000.0, 3000.0, 3000.01],
            c_mktsegment=["MACHINERY", "OTHER"],
        ),
        "part": draw.keyed_rows(
            range(1, 30),
            p_name=NAMES,
            p_brand=["B"],
            p_type=["big", "Big", "small"],
            p_size=[1],
            p_retailprice=[NAN, 2.5],
        ),
        "supplier": draw.keyed_rows(
            range(4), s_name=NAMES, s_nationkey=[1], s_acctbal=[1.0]
        ),
        "nation": [(key, f"NATION_{key}", 0) for key in range(4)],
    }


def _generate_event_tables(draw: RowGenerator) -> Tables:
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, micros) for micros in (0, 1, 999999)
    ] + [datetime(2018, 11, 4, 0, 30)]
    return {
        "events": draw.keyed_rows(
            draw.choices(range(40), k=300),
            ts=timestamps,
            user_id=[1, 1, 1, *range(2, 9)],
            event_type=["error", "purchase", "Error", ""],
            value=[1.0],
            props=['{"k": 1}', '{"k": null}', "{}", '{"k": 1', "[]", ""],
        ),
        "documents": draw.keyed_rows(
            range(12),
            text=["", ",", "a,,b ,\nc,", "no comma", "🙂,é"],
            lang=["en"],
            source=["web"],
            n_chars=[1],
        ),
    }


def _generate_csv_feeds(draw: RowGenerator) -> list[tuple]:
    numbers = [1, 2, 3, " 4 ", "-5", "007", "", "+6", "1.0", "x", "٣", 2**31, 2**63]
    dates = ["2012-02-29", " 2013-03-01", "2010-01-01"]
    dates += ["2013-02-29", "2013-3-1", "0000-00-00", "2013-03-01 10:00:00", ""]
    timestamps = ["2021-01-01 15:48:00", "2018-11-04 00:30:00"]
    timestamps += ["2021-02-30 10:00:00", "2021-01-01 24:00:00", "2021-01-01 1:00:00"]
    wkt_points = ["'POINT(45.100000 -2.300000)'", "POINT(10 0.000001)"]
    wkt_points += ["'POINT(1  2)'", "'point(1 2)'", "'POINT(1. 2)'", ""]
    product_keys = ["AA-BB-P1", "AA-CC-P1", "AA-BB-P2", "AA"]
    targets = ["0", "10.5", "99999999.99", "100000000", "1.234", "-1", "n/a"]
    accident_ids = [*range(40), "007", "-1", " 8", "", "9" * 19]
    # Use single-character placeholders for the accident columns that no job inspects.
    accident_columns = [
        accident_ids,
        timestamps,
        *"abc",
        ["Minor", ""],
        wkt_points,
        *"def",
        numbers,
        *"1ghi2jkl",
    ]
    return [
        *draw.csv_feed(
            "crm_cust_info",
            30,
            numbers,
            CUSTOMER_NUMBERS,
            ["Ann ", ""],
            ["Lee"],
            "MS?",
            "Fm?",
            dates,
        ),
        *draw.csv_feed(
            "crm_prd_info",
            30,
            numbers,
            product_keys,
            ["Cap"],
            numbers,
            ["M ", ""],
            dates,
            dates,
        ),
        *draw.csv_feed(
            "crm_sales_details",
            60,
            ["S1"],
            PRODUCT_NUMBERS,
            numbers,
            *[INTEGER_DATES] * 3,
            *[numbers] * 3,
        ),
        *draw.csv_feed("erp_cust", 12, ["NASK1", "K2"], dates, ["F", "Male", ""]),
        *draw.csv_feed("erp_loc", 12, ["K-1", "K-3"], ["DE", "", "Costa Lumera"]),
        *draw.csv_feed(
            "erp_px_cat",
            8,
            ["AA_BB", "AA_CC"],
            ["Gear"],
            ["Hats", "Maps"],
            ["Yes", "No "],
        ),
        *draw.csv_feed("targets", 20, ["Sam", "Kim", "Idle", "", " Lou"], targets),
        *draw.csv_feed("accidents", 60, *accident_columns, ending=""),
    ]


def _generate_json_feeds(draw: RowGenerator) -> list[tuple]:
    people = [
        draw.documents(
            12,
            id=range(30),
            first_name=NAMES,
            last_name="AB",
            email=["a@b.example"],
            extra=[[1]],
        )
        for _ in range(4)
    ]
    people += [[], [{"first_name": "Zed"}, {"id": None}, {"last_name": "A"}]]
    quotes = [
        draw.documents(
            12,
            _id=range(5),
            quantity=[0, 2, -3],
            price=[5, -5, 2**33],
            targetPrice=[9, 10],
        )
        for _ in range(4)
    ]
    comments = [[], draw.documents(3, user=NAMES, text=NAMES), [{}]]
    posts = draw.documents(
        20,
        _id=range(5),
        title=NAMES,
        author=NAMES,
        comments=comments,
        metadata=[{"views": 3, "likes": None}, {}],
    )
    series = draw.documents(
        20,
        _id=[{"$oid": "0f" * 12}, {}],
        name=NAMES,
        values=[[], [None], [3, None, -4, 3], [2**40, 2**40]],
    )
    feeds = {"people": people, "quotes": quotes, "posts": posts, "series": series}
    return [
        row for feed, values in feeds.items() for row in draw.json_feed(feed, values)
    ]
