"""Joins of sales to leads on case-insensitive customer name. A sale matches every lead with that name."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.functions.columns import alias_columns, all_not_null
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import broadcast_if_small
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import working_copy

BUYER_KEY = "buyer"
LEADS_PER_BUCKET = 32


def with_buyer_key(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer name and add the lowercased name as the `buyer` join key."""
    return df.filter(all_not_null("cust_name")).withColumn(
        BUYER_KEY, lower("cust_name")
    )


def join_sales_to_leads(
    sales: DataFrame, leads: DataFrame, *lead_columns: str
) -> DataFrame:
    """Join each sale to every lead of the same buyer, with `lead_columns` replacing same-named sale columns.

    Adaptive query execution detects skew from input size and misses the fan-out of a name with many leads. Those
    keys are salted instead: their leads are hashed into buckets and their sales are replicated to every bucket.
    """
    num_buckets = ceil(col("lead_count") / LEADS_PER_BUCKET).alias("parts")
    skewed_keys = broadcast_if_small(
        find_buyers_with_multiple_leads(leads)
        .select(BUYER_KEY, num_buckets)
        .filter("parts > 1")
    )
    keyed_sales, keyed_leads = (
        with_buyer_key(df).join(skewed_keys, BUYER_KEY, "left").fillna(1, "parts")
        for df in (sales, leads)
    )
    salted_leads = keyed_leads.select(
        BUYER_KEY, *lead_columns, pmod(xxhash64(*lead_columns), "parts").alias("part")
    )
    replicated_sales = keyed_sales.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    ).drop(*lead_columns, "parts")
    return replicated_sales.join(salted_leads, [BUYER_KEY, "part"]).drop("part")


def aggregate_sale_lead_pairs(
    sales: DataFrame,
    leads: DataFrame,
    sale_columns: Sequence[str],
    lead_columns: Sequence[str],
) -> DataFrame:
    """Join pre-aggregated sales and leads, as an alternative to `join_sales_to_leads` for additive reports.

    Returns the given columns plus `pairs` (pair count), `amount` (their total) and `priced_pairs` (pairs with a
    non-null amount). Aggregating both sides before the join avoids fan-out: a name with a million leads and a
    million sales produces a few weighted rows instead of every pair.
    """
    agg_exprs = {
        "sales": count("*"),
        "sum": F.sum("sales_amt"),
        "priced": count("sales_amt"),
    }
    sales_totals = (
        with_buyer_key(sales)
        .groupBy(BUYER_KEY, *sale_columns)
        .agg(*alias_columns(agg_exprs))
    )
    lead_counts = (
        with_buyer_key(leads)
        .groupBy(BUYER_KEY, *lead_columns)
        .agg(count("*").alias("leads"))
    )
    weighted_exprs = [
        "sales * leads AS pairs",
        "sum * leads AS amount",
        "priced * leads AS priced_pairs",
    ]
    return sales_totals.join(lead_counts, BUYER_KEY).selectExpr(
        *sale_columns, *lead_columns, *weighted_exprs
    )


def find_buyers_with_multiple_leads(leads: DataFrame) -> DataFrame:
    """Return each `buyer` with a `lead_count` above one, whose sales fan out when joined to leads."""
    return (
        with_buyer_key(leads)
        .groupBy(BUYER_KEY)
        .agg(count("*").alias("lead_count"))
        .filter("lead_count > 1")
    )


def lead_sales_rekey(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate working copies of `leads` and `lead_sales`, replacing each sale's serial `cust_id` with its lead's.

    Drops `postal_code` from leads and writes names shared by multiple leads to `shared_lead_names`. The sales
    table is replaced only once the new version is fully written, and the migration is idempotent.
    """
    store = TableStore(spark, store_dir)
    leads, sales = run_concurrently(
        spark, partial(working_copy, store, data_dir), ["leads", "lead_sales"]
    )
    migrated_tables = {
        "leads": leads.drop("postal_code"),
        "shared_lead_names": find_buyers_with_multiple_leads(leads),
        "lead_sales": join_sales_to_leads(sales, leads, "cust_id").select(
            *sales.columns
        ),
    }
    return store.replace_all(migrated_tables, change_id="rekey")["lead_sales"]
