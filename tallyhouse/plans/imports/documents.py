"""Flattening of nested JSON documents and delimited text into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    col,
    lit,
    posexplode_outer,
)

from tallyhouse.functions.numbers import add_known
from tallyhouse.operators.selection import explode_delimited
from tallyhouse.sources.documents import (
    explode_arrays,
    get_malformed_rows,
    flatten_objects,
    parse_documents,
)
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table

POST_SCHEMA = """struct<
    _id: bigint, title: string, author: string, comments: array<struct<user: string, text: string>>,
    metadata: struct<views: bigint, likes: bigint>>"""
SERIES_SCHEMA = (
    "struct<_id: struct<`$oid`: string>, name: string, values: array<bigint>>"
)
QUOTES_SCHEMA = (
    "array<struct<_id: bigint, quantity: bigint, price: bigint, targetPrice: bigint>>"
)


def post_comments_flatten(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten posts to one row per comment, keeping a single row for each post without comments.

    Lines that are not valid JSON objects are written to `posts_broken_lines`.
    """
    parsed = parse_documents(read_feed(spark, data_dir, "posts"), POST_SCHEMA)
    TableStore(spark, store_dir).replace(
        "posts_broken_lines", get_malformed_rows(parsed)
    )
    comments = flatten_objects(parsed).select(
        "*", posexplode_outer("comments").alias("index", "comment")
    )
    return comments.selectExpr(
        "_id AS post_id",
        "title",
        "author",
        "metadata.views",
        "metadata.likes",
        "index + 1 AS comment_no",
        "comment.user AS comment_user",
        "comment.text AS comment_text",
    )


def document_array_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series document's object id with the size, sum, minimum and maximum of its `values` array.

    Null elements count toward the size only. Lines that are not valid JSON objects are skipped.
    """
    return flatten_objects(
        parse_documents(read_feed(spark, data_dir, "series"), SERIES_SCHEMA)
    ).select(
        col("_id.`$oid`").alias("object_id"),
        "name",
        array_size("values").alias("value_count"),
        aggregate("values", lit(None).cast("bigint"), add_known).alias("value_sum"),
        array_min("values").alias("value_min"),
        array_max("values").alias("value_max"),
    )


def document_sales_over_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes whose quantity times price exceeds their target price, with the excess.

    Each file holds one JSON array. Malformed files and quotes missing any of the three values are skipped.
    The comparison uses exact decimal arithmetic; an excess that overflows bigint is returned as null.
    """
    quotes = explode_arrays(
        parse_documents(
            read_feed(spark, data_dir, "quotes", whole_files=True), QUOTES_SCHEMA
        )
    )
    quantity, price = (
        col(name).cast("decimal(19,0)") for name in ("quantity", "price")
    )
    excess = quantity * price - col("targetPrice")
    output_columns = [
        col("_id").alias("quote_id"),
        "quantity",
        "price",
        col("targetPrice").alias("target_price"),
    ]
    return quotes.filter(excess > 0).select(
        *output_columns, excess.try_cast("bigint").alias("excess")
    )


def split_to_rows(
    spark: SparkSession, data_dir: str, separator: str = ","
) -> DataFrame:
    """Split each document's text on `separator` into one row per token, with its position.

    Tokens are not trimmed or dropped, so rejoining them in order reproduces the original text.
    """
    return explode_delimited(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        "text",
        separator,
    )
