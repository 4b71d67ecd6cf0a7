"""Maintenance jobs for the stored order tables. Each is safe to interrupt at any point and rerun."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.changes import (
    delete_where,
    rename_columns,
    reset_where,
    cast_columns,
    update_where,
    with_defaults,
    with_generated_keys,
)
from tallyhouse.operators.joins import join_children, with_match_flag
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table, working_copy

log = logging.getLogger(__name__)

ORDERS = "orders"
LINES = "lineitem"
ARCHIVE = "orders_archive"
ISSUED_KEYS = "orders_issued_keys"
LEDGER_TABLE = "order_ledger"
ORDER_DEFAULTS = {"o_orderstatus": "O"}


def archive_orders(store: TableStore, customers: DataFrame, cutoff: dt.date) -> None:
    """Move the orders dated before `cutoff` from `orders` to `orders_archive`, adding their customer's name.

    The archive is written first and skips already archived orders, so a failure between the writes loses no data.
    """
    is_before_cutoff = col("o_orderdate") < date_literal(cutoff)
    active_orders = store.read(ORDERS)
    to_archive = active_orders.filter(is_before_cutoff)
    if store.exists(ARCHIVE):
        to_archive = to_archive.join(store.read(ARCHIVE), "o_orderkey", "left_anti")
    enriched = to_archive.join(customers, expr("o_custkey = c_custkey"), "left")
    store.append(
        ARCHIVE, enriched.selectExpr(*active_orders.columns, "c_name AS customer_name")
    )
    store.replace(ORDERS, delete_where(active_orders, is_before_cutoff))


def update_customer_orders(
    store: TableStore, customers: DataFrame, change_id: str, **assignments: Column
) -> int:
    """Update the stored orders of `customers` and return the updated row count. Idempotent per `change_id`."""
    if store.holds_change(ORDERS, change_id):
        return 0
    observation = Observation()
    orders = with_match_flag(
        store.read(ORDERS), customers, {"o_custkey": "c_custkey"}, "chosen"
    )
    orders = orders.observe(observation, count_if("chosen").alias("chosen"))
    store.replace(
        ORDERS,
        update_where(orders, col("chosen"), **assignments).drop("chosen"),
        change_id,
    )
    log.info(
        "%s: change %s updated %d rows", ORDERS, change_id, observation.get["chosen"]
    )
    return observation.get["chosen"]


def insert_orders(
    store: TableStore,
    orders: DataFrame,
    lines: DataFrame,
    staging_key: str,
    change_id: str,
) -> DataFrame:
    """Insert new orders and their line items with generated keys. Idempotent per `change_id`.

    Both inputs have the `staging_key` column, which is unique in `orders` and determines the order of the new
    keys. Omitted columns take their defaults. The keys are reserved in `orders_issued_keys` before anything
    else is written, so a retry reuses them and no other insert can allocate them.

    Returns each new order as stored, joined to its stored line items.
    """
    stored_orders = store.read(ORDERS)
    stored_lines = store.read(LINES)
    if not store.holds_change(ISSUED_KEYS, change_id):
        used_keys = stored_orders.select("o_orderkey")
        if store.exists(ISSUED_KEYS):
            used_keys = used_keys.union(store.read(ISSUED_KEYS).select("o_orderkey"))
        staged_orders = orders.select(
            lit(change_id).alias("change_id"), col(staging_key).alias("draft")
        )
        store.append(
            ISSUED_KEYS,
            with_generated_keys(staged_orders, "o_orderkey", ["draft"], used_keys),
            change_id,
        )
    key_mapping = (
        store.read(ISSUED_KEYS)
        .filter(col("change_id") == change_id)
        .select("draft", "o_orderkey")
    )

    def with_order_key(df: DataFrame, key_column: str) -> DataFrame:
        return df.join(key_mapping.toDF(staging_key, key_column), staging_key).drop(
            staging_key
        )

    new_orders = with_defaults(
        with_order_key(orders, "o_orderkey"), stored_orders.schema, ORDER_DEFAULTS
    )
    all_orders = store.append(ORDERS, new_orders, change_id)
    all_lines = store.append(
        LINES,
        with_defaults(with_order_key(lines, "l_orderkey"), stored_lines.schema, {}),
        change_id,
    )

    # The new keys are consecutive, so a range filter can skip older rows using file statistics.
    is_new = col("o_orderkey").between(
        *key_mapping.agg(F.min("o_orderkey"), F.max("o_orderkey")).first()
    )
    new_lines = all_lines.withColumnRenamed("l_orderkey", "o_orderkey").filter(is_new)
    return join_children(all_orders.filter(is_new), new_lines, "o_orderkey")


def archive_old_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: dt.date = dt.date(1999, 1, 1),
) -> DataFrame:
    """Archive old orders from a working copy of `orders`, and return the union of archived and active orders.

    Archived orders include the customer name. Orders with a null date stay active. After rerunning an
    interrupted job, every order is in exactly one of the two tables.
    """
    store = TableStore(spark, store_dir)
    working_copy(store, data_dir, ORDERS)
    archive_orders(store, read_table(spark, data_dir, "customer"), cutoff)
    output_columns = ["o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"]
    archived = store.read(ARCHIVE).selectExpr(
        *output_columns, "customer_name", "'Archived' AS status"
    )
    return archived.unionByName(
        store.read(ORDERS).selectExpr(*output_columns, "'Active' AS status"),
        allowMissingColumns=True,
    )


def update_orders_by_customer(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    nations: tuple[str, ...] = ("NATION_1", "NATION_2"),
    change_id: str = "reprice",
) -> DataFrame:
    """Double the price of orders from customers in `nations` and mark them finished, in a working copy of `orders`.

    The update is atomic and the updated row count is logged. A rerun with the same `change_id`
    does not double the prices again.
    """
    store = TableStore(spark, store_dir)
    working_copy(store, data_dir, ORDERS)
    selected_nations = read_table(spark, data_dir, "nation").filter(
        col("n_name").isin(*nations)
    )
    customers = read_table(spark, data_dir, "customer").join(
        selected_nations, expr("c_nationkey = n_nationkey"), "left_semi"
    )
    update_customer_orders(
        store,
        customers,
        change_id,
        o_totalprice=col("o_totalprice") * 2,
        o_orderstatus=lit("F"),
    )
    return store.read(ORDERS)


def delete_orders_by_customer(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    segment: str = "MACHINERY",
) -> DataFrame:
    """Delete the orders of customers in one market segment from a working copy of `orders`.

    Orders with no matching customer are retained. Returns the remaining orders.
    """
    store = TableStore(spark, store_dir)
    customers = read_table(spark, data_dir, "customer").filter(
        col("c_mktsegment") == segment
    )
    remaining_orders = working_copy(store, data_dir, ORDERS).join(
        customers, expr("o_custkey = c_custkey"), "left_anti"
    )
    return store.replace(ORDERS, remaining_orders)


def reopen_recent_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: dt.date = dt.date(2000, 1, 1),
) -> DataFrame:
    """Reopen pending orders dated on or after `since` in a working copy of `orders`.

    Status is reset to its default (open) and priority, which has no default, to null. Orders with a null date
    are unchanged. The update is atomic and idempotent.
    """
    store = TableStore(spark, store_dir)
    should_reopen = (col("o_orderstatus") == "P") & (
        col("o_orderdate") >= date_literal(since)
    )
    orders = working_copy(store, data_dir, ORDERS)
    return store.replace(
        ORDERS,
        reset_where(
            orders, should_reopen, ORDER_DEFAULTS, "o_orderstatus", "o_orderpriority"
        ),
    )


def migrate_order_columns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate `order_ledger`, a copy of `orders`, to decimal and date types and unprefixed column names.

    Prices are rounded to cents, and NaN and infinity become null. If any other price overflows the new type, the
    job fails and the table is unchanged. The migration is idempotent.
    """
    store = TableStore(spark, store_dir)
    ledger = store.replace(LEDGER_TABLE, read_table(spark, data_dir, ORDERS), "copy")
    if store.holds_change(LEDGER_TABLE, "migrate"):
        return ledger
    cleaned_ledger = ledger.withColumn(
        "o_totalprice", finite_or_null(col("o_totalprice"))
    )
    typed_ledger = cast_columns(
        cleaned_ledger, o_totalprice="decimal(18,2)", o_orderdate="date"
    )
    return store.replace(
        LEDGER_TABLE,
        rename_columns(typed_ledger, lambda name: name.removeprefix("o_")),
        "migrate",
    )
