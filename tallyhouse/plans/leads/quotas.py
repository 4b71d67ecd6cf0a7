"""Quota attainment per salesperson."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, replace

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.parsing import parse_matching
from tallyhouse.sources.delimited import split_fields
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table

TARGET_FIELDS = ["sales_person", "target"]
TARGET_AMOUNT_PATTERN = r"[0-9]{1,8}(?:\.[0-9]{1,2})?"


def parse_targets(lines: DataFrame) -> DataFrame:
    """Parse the feed into one row per `sales_person` with their maximum `target_amt`, or null if none is valid."""
    fields = split_fields(
        lines.select(replace("line", lit("\r")).alias("line")), TARGET_FIELDS
    )
    return (
        fields.filter(f"field_count = {len(TARGET_FIELDS)} AND sales_person <> ''")
        .groupBy("sales_person")
        .agg(
            F.max(
                parse_matching("target", TARGET_AMOUNT_PATTERN, "decimal(10,2)")
            ).alias("target_amt")
        )
    )


def quota_attainment(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load `sales_targets` from CSV and compute each salesperson's attainment, flagging those with no sales.

    `attainment` is total sales as a fraction of the target, or null without a usable target. Salespeople listed
    more than once get their highest target, and those missing from the feed are excluded.
    """
    lines = read_feed(spark, data_dir, "targets", header=True)
    targets = TableStore(spark, store_dir).replace(
        "sales_targets", parse_targets(lines)
    )
    sales_totals = (
        read_table(spark, data_dir, "lead_sales")
        .groupBy(col("sp_assigned").alias("sales_person"))
        .agg(count("*").alias("sale_count"), F.sum("sales_amt").alias("total_sales"))
    )
    return (
        targets.join(sales_totals, "sales_person", "left")
        .fillna(0, ["sale_count", "total_sales"])
        .withColumns(
            {
                "attainment": ratio("total_sales", "target_amt"),
                "no_sale": expr("sale_count = 0"),
            }
        )
    )
