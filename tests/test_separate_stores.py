"""Tests for reports that join tables from separate stores. All people and companies are fictional."""

from decimal import Decimal

import pytest

from tallyhouse.operators.joins import natural_join
from tallyhouse.plans.leads.buyers import own_lead_sales
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import working_copy
from tests.examples import records
from tests.support import assert_same_rows, write_tables


def test_sales_join_to_leads_from_separate_store(spark, tmp_path_factory):
    leads = records(
        "cust_name sp_assigned",
        ("Acme", "Sam"),
        ("ACME", "Sam"),
        ("Bolt", None),
        (None, "Sam"),
    )
    sales = records(
        "cust_name sp_assigned sales_amt",
        ("acme", "Sam", Decimal("10.00")),
        ("Acme", "Sam", None),
        (None, "Sam", Decimal("1.00")),
        ("Acme", "Kim", Decimal("5.00")),
        ("Bolt", None, Decimal("2.00")),
    )
    store_dir = str(tmp_path_factory.mktemp("marketing"))
    working_copy(
        TableStore(spark, store_dir),
        write_tables(tmp_path_factory.mktemp("leads"), leads=leads),
        "leads",
    )
    actual_df = own_lead_sales(
        spark,
        write_tables(tmp_path_factory.mktemp("sales"), lead_sales=sales),
        store_dir,
    )
    expected = [
        ("Sam", 3, Decimal("11.00"), 2, Decimal("10.00")),
        ("Kim", 1, Decimal("5.00"), 0, None),
        (None, 1, Decimal("2.00"), 0, None),
    ]
    assert_same_rows(actual_df, expected)


def test_natural_join_uses_all_common_columns_and_requires_at_least_one(spark):
    left = spark.sql(
        "VALUES ('x', 1, 1), ('y', 1, 2), ('z', NULL, 1) AS t (name, a, b)"
    )
    right = spark.sql("VALUES (1, 1, 7), (1, NULL, 8) AS t (B, a, amount)")
    assert_same_rows(natural_join(left, right), [(1, 1, "x", 7)])
    with pytest.raises(ValueError):
        natural_join(left, right.select("amount"))
