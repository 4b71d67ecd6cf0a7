"""Test jobs on small inputs against hand-calculated results. All people, companies and products are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.catalog import jobs
from tests.support import collect_sorted_rows, make_upload_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns sorted rows for the selected columns."""

    def run_job(
        job_name: str, columns: str = "*", parameters: dict | None = None, **tables
    ) -> list[tuple]:
        result_df = jobs()[job_name](
            spark, write_tables(tmp_path, **tables), **(parameters or {})
        )
        return collect_sorted_rows(result_df.select(*columns.split()))

    return run_job


class TestWarehouse:
    def test_loads_source_files_into_star_schema(self, run):
        uploads = [
            *make_upload_rows(
                "crm_cust_info",
                "header",
                "9,K9,Ann,Lee,M,,2020-01-01\r",
                "4,K4,Bo,Ng,S,M,2020-01-01\r",
            ),
            *make_upload_rows(
                "crm_prd_info",
                "header",
                "1,WC-SK-OAR,Oar,5,R ,2010-01-01,\r",
                "2,WC-SK-OAR,Oar,6,T ,2012-01-01,",
            ),
            *make_upload_rows(
                "crm_sales_details",
                "header",
                "S1,OAR,9,20130102,0,0,,2,10\r",
                "S2,MAP,5,20130230,0,0,7,1,7\r",
            ),
            *make_upload_rows("erp_cust", "header", "NASK9,1980-01-01,F\r"),
            *make_upload_rows("erp_loc", "header", "K-9,DE\r"),
            *make_upload_rows("erp_px_cat", "header", "WC_SK,Watercraft,Skiffs,Yes\r"),
        ]
        assert run("warehouse_load_from_files", uploads=uploads) == [
            (
                "S1",
                date(2013, 1, 2),
                20,
                2,
                10,
                2,
                9,
                "Germany",
                "Female",
                1,
                "OAR",
                "Watercraft",
                "Touring",
            ),
            ("S2", None, 7, 1, 7, *[None] * 8),
        ]

    def test_corrects_amounts_and_prices_from_raw_values(self, run):
        cases = [
            ((30, 3, 10), (30, 10)),
            ((31, 3, 10), (30, 10)),
            ((None, 2, 4), (8, 4)),
            ((25, 2, -10), (20, 13)),
            ((25, 2, None), (25, 13)),
            ((-5, 2, None), (None, -3)),
            ((9, 0, 0), (0, None)),
        ]
        sales_lines = [
            (f"S{index}", "P", 1, 0, 0, 0, *raw) for index, (raw, _) in enumerate(cases)
        ]
        cleaned_rows = run(
            "silver_sales",
            "sls_ord_num sls_sales sls_price",
            crm_sales_details=sales_lines,
        )
        assert [row[1:] for row in cleaned_rows] == [expected for _, expected in cases]

    def test_sales_line_uses_product_cost_as_of_order_date(self, run):
        cost_by_year = {2010: 5, 2012: 6}
        versions = [
            (year, "WC-SK-OAR", "Oar", cost, "R", datetime(year, 1, 1), None)
            for year, cost in cost_by_year.items()
        ]
        sales_lines = [
            {"sls_prd_key": "OAR", "sls_order_dt": order_date}
            for order_date in (20091231, 20111231, 20120101)
        ]
        assert run(
            "sales_at_product_version",
            "sls_order_dt prd_cost",
            crm_prd_info=versions,
            crm_sales_details=sales_lines,
        ) == [
            (date(2009, 12, 31), None),
            (date(2011, 12, 31), 5),
            (date(2012, 1, 1), 6),
        ]

    def test_kpi_sheet_reports_formatted_metrics(self, run):
        products = [{"prd_key": "WC-SK-OAR"}, {"prd_key": "NV-CH-MAP"}]
        categories = [
            ("WC_SK", "Watercraft", "Skiffs", "No"),
            ("NV_CH", "Navigation", "Charts", "No"),
        ]
        sales_lines = [
            ("S1", "OAR", 1, 20130105, 0, 0, 900, 1, 900),
            ("S2", "MAP", 1, 20130101, 0, 0, 900, 3, 300),
            ("S3", "MAP", 1, 20130201, 0, 0, 2, 1, 2),
        ]
        kpis = run(
            "business_kpi_sheet",
            crm_prd_info=products,
            erp_px_cat=categories,
            crm_sales_details=sales_lines,
        )
        assert dict(kpis) == {
            "Total Revenue": "1,802.00",
            "Average Price": "400.67",
            "Total Units Sold": "5",
            "Max Sales Order ID": "S2",
            "Min Sales Order ID": "S3",
            "Highest Sales Date": "2013-01-05",
            "Lowest Sales Date": "2013-02-01",
            "Highest Sales Category": "Navigation, Watercraft",
            "Lowest Sales Subcategory": "Charts",
        }


class TestLeads:
    def test_rollup_counts_sale_for_each_lead_with_matching_name(self, run):
        leads = [
            {"cust_name": "Acme", "region": "East", "state": "A"},
            {"cust_name": "ACME", "region": "East", "state": "B"},
            {"cust_name": "Idle", "region": "West", "state": "C"},
        ]
        sales = [
            {"cust_name": name, "sales_amt": Decimal(10)}
            for name in ("acme", "Stranger")
        ]
        assert run("region_state_rollup", leads=leads, lead_sales=sales) == [
            (0, "East", "A", 10, 1),
            (0, "East", "B", 10, 1),
            (1, "East", "ALL STATES", 20, 2),
            (2, "ALL REGIONS", "ALL STATES", 20, 2),
        ]

    def test_computes_quota_attainment_per_salesperson(self, run):
        targets = make_upload_rows(
            "targets", "header", "Sam,100\r", "Sam,200.00\r", "Kim,n/a\r"
        )
        sales = [
            {"sp_assigned": name, "sales_amt": Decimal(25)}
            for name in ("Sam", "Sam", "Lou")
        ]
        assert run("quota_attainment", uploads=targets, lead_sales=sales) == [
            ("Kim", None, 0, 0, None, True),
            ("Sam", 200, 2, 50, 0.25, False),
        ]


class TestRetail:
    def test_moving_average_skips_missing_months_and_ytd_resets_in_january(self, run):
        sales_by_month = {
            date(2000, 11, 1): 10,
            date(2000, 12, 1): 20,
            date(2001, 2, 1): 40,
            date(2001, 3, 1): None,
        }
        sales_rows = [
            (month, "Toys", amount) for month, amount in sales_by_month.items()
        ]
        totals = run(
            "retail_moving_totals", parameters={"months": 3}, retail_sales=sales_rows
        )
        assert [row[3:] for row in totals] == [
            (1, 10, 10, 10),
            (2, 15, 30, 30),
            (2, 30, 40, 70),
            (1, 40, 40, 70),
        ]

    def test_seasonal_comparison_uses_same_month_of_prior_years(self, run):
        sales_rows = [
            (date(year, 6, 1), "Toys", amount)
            for year, amount in ((2000, 10), (2001, 30), (2005, 30))
        ]
        columns = "sales_month prev_year_sales pct_of_prior pct_of_2_prev"
        comparison_rows = run(
            "retail_seasonal_comparison", columns, {"years": 2}, retail_sales=sales_rows
        )
        assert [row[1:] for row in comparison_rows] == [
            (None, None, None),
            (10, 300, None),
            (30, 150, 150),
        ]


class TestTerms:
    TERMS = [
        ("long", date(2001, 1, 3), date(2004, 1, 3), "AK", "F"),
        ("back", date(1990, 3, 1), date(1990, 4, 1), "AK", "M"),
        ("back", date(1992, 2, 1), date(1992, 12, 31), "WY", "M"),
    ]

    def test_retention_by_term_start_counts_full_years(self, run):
        assert run("retention_by_term_start", legislator_terms=self.TERMS) == [
            (0, 2, 2, 1.0),
            (1, 2, 1, 0.5),
        ]

    def test_retention_in_office_counts_year_ends(self, run):
        assert run(
            "retention_in_office", "period pct_retained", legislator_terms=self.TERMS
        ) == [
            (0, 1.0),
            (1, 0.5),
            (2, 1.0),
        ]

    @pytest.mark.parametrize(
        ("as_of", "warned"),
        [(date(2003, 10, 3), []), (date(2003, 10, 4), [("long", 2)])],
    )
    def test_flags_terms_with_less_than_three_full_months_remaining(
        self, run, as_of, warned
    ):
        columns = "id_bioguide months_left"
        assert (
            run(
                "terms_ending_soon",
                columns,
                {"as_of": as_of},
                legislator_terms=self.TERMS,
            )
            == warned
        )


class TestStaff:
    def test_summarizes_salary_history_per_employee(self, run):
        def make_salary_record(year, month, salary, promotion="No"):
            return date(year, month, 15), Decimal(salary), promotion

        employees = [
            {
                "empid": 1,
                "salary_history": [
                    make_salary_record(2021, 1, 400, "YES"),
                    make_salary_record(2020, 1, 300),
                    make_salary_record(2021, 6, 360),
                ],
            },
            {
                "empid": 2,
                "salary_history": [
                    make_salary_record(2019, 1, 100),
                    make_salary_record(2019, 2, 120),
                ],
            },
            {"empid": 3, "salary_history": [make_salary_record(2018, 1, 500)]},
            {"empid": 4, "salary_history": []},
        ]
        assert run("salary_history_report", employees=employees) == [
            (1, 360, 1, Decimal("33.33"), "N", 8.5, 2),
            (2, 120, 0, 20, "Y", 1.0, 1),
            (3, 500, 0, None, "Y", None, 3),
        ]

    def test_groups_employees_by_hierarchy_root(self, run):
        manager_by_employee = {1: None, 2: 1, 3: 2, 4: None, 5: 6, 6: 5, 7: 99}
        employees = [
            {"empid": empid, "mgrid": mgrid}
            for empid, mgrid in manager_by_employee.items()
        ]
        assert run("hierarchy_families", employees=employees) == [
            (1, 1, 3, True),
            (2, 1, 3, False),
            (3, 1, 3, False),
            (4, 4, 1, False),
            *[(empid, None, None, False) for empid in (5, 6, 7)],
        ]


class TestEvents:
    STATES = ["ok", "ok", "error", "ok", "error", "error", "error"]
    EVENTS = [
        (event_id, datetime(2024, 1, 1 + event_id), 7, state, None, None)
        for event_id, state in enumerate(STATES)
    ]

    def test_groups_consecutive_statuses_into_islands(self, run):
        assert run(
            "status_islands", "run_no event_type run_length", events=self.EVENTS
        ) == [
            (1, "ok", 2),
            (2, "error", 1),
            (3, "ok", 1),
            (4, "error", 3),
        ]

    def test_detects_long_runs(self, run):
        assert run("long_runs", events=self.EVENTS) == [("error", 4, 6, 3, "4,5,6")]

    def test_detects_aba_event_patterns(self, run):
        assert run("sandwich_pattern", "event_id outer_type", events=self.EVENTS) == [
            (1, "ok"),
            (2, "error"),
        ]


@pytest.mark.parametrize(
    ("second_year", "absent"),
    [([], [None, 1, 2]), ([2, 3], [1]), ([2, None], [])],
    ids=["empty", "known", "unknown"],
)
def test_customer_not_in_comparison_follows_sql_null_semantics(
    run, second_year, absent
):
    purchases = [(1999, customer_id) for customer_id in (None, 1, 2)] + [
        (2000, customer_id) for customer_id in second_year
    ]
    orders = [
        {
            "o_orderkey": order_key,
            "o_custkey": customer_id,
            "o_orderdate": datetime(year, 6, 1),
        }
        for order_key, (year, customer_id) in enumerate(purchases)
    ]
    comparison_rows = run(
        "customer_set_comparison", "operation o_custkey", orders=orders
    )
    assert [
        customer_id
        for operation, customer_id in comparison_rows
        if operation == "not_in"
    ] == absent
