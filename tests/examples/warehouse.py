from tests.examples import Example, records
from tests.support import make_upload_rows

BRONZE_TABLES = {
    "crm_cust_info": records(
        "cust_id cust_key cust_gender",
        (1, "K1", "F"),
        (2, "K2", ""),
        (2, "K2", ""),
        (0, " K", None),
    ),
    "crm_prd_info": records(
        "prd_id prd_key prd_nm prd_cost",
        (None, "WC-SK-OAR", "na", 0),
        (7, "XX-XX-MAP", None, 3),
    ),
    "crm_sales_details": records(
        "sls_ord_num sls_sales sls_quantity sls_price",
        ("S1", 6, 2, 3),
        ("s1", 7, 2, 3),
        ("S2", 7, 2, 3),
        ("", 5, 2, None),
    ),
    "erp_cust": records(
        "cid gen", ("NASK1", "M\r"), ("K2", "M"), ("K3", " \r"), ("K4", "É")
    ),
    "erp_loc": [
        ("K-1-", " de\r"),
        ("K2", "united states"),
        ("K3", "Costa Lumera"),
        ("K4", "\r"),
        ("K5", None),
    ],
    "erp_px_cat": [("WC_SK", "Watercraft", None, "Yes\r")],
}
# These suffixes deliberately corrupt a JSON line by closing or extending any wrapper a parser might add around it.
JSON_SUFFIXES = ['],"x":[', '],"x":[1', "]}", ",{}", ",[{}]", ',"x":1', " x", ""]


def json_lines(feed: str, template: str) -> dict:
    """Build an uploads table with one line per suffix, numbered from 0. Only the last line (7) is valid JSON."""
    return {
        "uploads": make_upload_rows(
            feed,
            *[
                template.replace("#", str(n)) + suffix
                for n, suffix in enumerate(JSON_SUFFIXES)
            ]
        )
    }


EXAMPLES = [
    Example(
        "bronze_key_check",
        BRONZE_TABLES,
        [
            ("crm_cust_info", "0", "missing", 1),
            ("crm_cust_info", "2", "repeated", 2),
            ("crm_prd_info", None, "missing", 1),
            ("crm_sales_details", "", "missing", 1),
        ],
    ),
    Example(
        "bronze_text_check",
        BRONZE_TABLES,
        [
            ("erp_cust", "gen", 4, 1, 2, 1, 2),
            ("erp_px_cat", "subcat", 0, 0, 0, 0, None),
        ],
        where="column_name IN ('gen', 'subcat')",
    ),
    Example(
        "bronze_value_domains",
        BRONZE_TABLES,
        [
            (None, None, 1),
            ("", "", 2),
            (" \r", "200D", 1),
            ("F", "46", 1),
            ("M", "4D", 1),
            ("M\r", "4D0D", 1),
            ("É", "C389", 1),
        ],
        columns="raw_value hex_value row_count",
        where="column_name IN ('gen', 'cust_gender')",
    ),
    Example(
        "sales_amount_check", BRONZE_TABLES, [(5, 2, None, 5, 3, 1), (7, 2, 3, 6, 3, 2)]
    ),
    Example(
        "customer_gender_sources",
        BRONZE_TABLES,
        [("Female", "Male", "Female", 1), ("NA", "Male", "Male", 1)],
    ),
    Example(
        "product_null_profile",
        BRONZE_TABLES,
        [
            ("product_key", 1, 2, 0, 0),
            ("product_name", 4, 2, 1, 1),
            ("category", 6, 2, 1, 0),
            ("cost", 9, 2, 0, 1),
        ],
        where="column_position IN (1, 4, 6, 9)",
    ),
    Example(
        "silver_erp_locations",
        BRONZE_TABLES,
        [
            ("K1", "Germany"),
            ("K2", "United States"),
            ("K3", "CostaLumera"),
            ("K4", "NA"),
            ("K5", "NA"),
        ],
    ),
    Example("silver_categories", BRONZE_TABLES, [("WC_SK", "Watercraft", None, "Yes")]),
    Example(
        "bronze_load_warnings",
        {
            "uploads": make_upload_rows(
                "erp_cust",
                "header",
                "K1,2000-02-29,F",
                "K2,2001-02-29,F",
                "K3,2001-02-28",
            )
        },
        [(3, False, "bdate"), (4, True, "")],
        "line_no ragged defaulted",
    ),
    Example(
        "post_comments_flatten",
        json_lines("posts", '{"_id":#,"title":"t"}'),
        [(7, "t")],
        "post_id title",
    ),
    Example(
        "document_array_stats",
        json_lines("series", '{"values":[#,null]}'),
        [(2, 7)],
        "value_count value_sum",
    ),
    Example(
        "people_json_load", json_lines("people", '[{"id":#}]'), [(7, None, None, None)]
    ),
    Example(
        "people_json_load",
        {
            "uploads": make_upload_rows(
                "people",
                '[null, {"id":"x","email":"a"}, {"id":1.5}, {"id":4}, {"email":"b"}]',
            )
        },
        [(4, None, None, None), (5, None, None, "b")],
    ),
    Example(
        "document_sales_over_target",
        json_lines("quotes", '[{"_id":#,"quantity":2,"price":3,"targetPrice":5}]'),
        [(7, 2, 3, 5, 1)],
    ),
    Example(
        "document_sales_over_target",
        {
            "uploads": make_upload_rows(
                "quotes",
                '[{"_id":1,"quantity":-4000000000,"price":4000000000,"targetPrice":0}]',
                '[{"_id":2,"quantity":4000000000,"price":4000000000,"targetPrice":9000000000000000000}]',
                '[{"_id":3,"quantity":2,"price":3,"targetPrice":6}, null]',
            )
        },
        [(2, 7 * 10**18)],
        "quote_id excess",
    ),
    Example(
        "event_properties",
        {
            "events": records(
                "event_id props",
                *enumerate(
                    [*('{"k":5}' + suffix for suffix in JSON_SUFFIXES), "{}", None]
                )
            )
        },
        [
            *[(n, None, False) for n in range(7)],
            (7, 5, True),
            (8, None, True),
            (9, None, False),
        ],
    ),
    Example(
        "split_to_rows",
        {"documents": records("doc_id text", (1, "a,, b"), (2, ""), (3, None))},
        [(1, 1, "a"), (1, 2, ""), (1, 3, " b"), (2, 1, ""), (3, 1, None)],
    ),
]
