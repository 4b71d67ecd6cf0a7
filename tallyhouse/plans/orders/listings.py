"""Joins, pagination and set comparisons over the order tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    when,
)

from tallyhouse.functions.dates import in_year_range
from tallyhouse.operators.joins import nulls_allow_not_in, not_in, join_children
from tallyhouse.operators.selection import (
    paginate,
    sample_rows,
    deduplicate_undirected_edges,
)
from tallyhouse.operators.sequences import reverse_within_group
from tallyhouse.sources.tables import read_table


def orders_page(
    spark: SparkSession, data_dir: str, skip: int = 6, size: int = 3
) -> DataFrame:
    """One page of the orders from the most expensive down, with each row's place in the whole order.

    The order key settles equal prices, so successive pages neither repeat nor miss an order. Orders without a
    price come last.
    """
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_totalprice"
    )
    return paginate(orders, [desc("o_totalprice"), "o_orderkey"], skip, size)


def random_order_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample `size` orders uniformly without replacement. A given seed yields the same sample on any cluster."""
    return sample_rows(
        read_table(spark, data_dir, "orders"), ["o_orderkey"], size, seed
    )


def customer_order_outer_join(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Return every customer with their tier, nation and orders in `year`, including customers with no orders.

    The tier is based on account balance: Bronze below 2,000, Silver up to 3,000 and Gold above.
    """
    balance = col("c_acctbal")
    tier = (
        when(balance < 2000, "Bronze")
        .when(balance <= 3000, "Silver")
        .when(balance > 3000, "Gold")
    )
    customers = (
        read_table(spark, data_dir, "customer")
        .join(
            read_table(spark, data_dir, "nation"),
            expr("c_nationkey = n_nationkey"),
            "left",
        )
        .select("c_custkey", "c_name", tier.alias("tier"), "n_name")
    )
    orders = (
        read_table(spark, data_dir, "orders")
        .filter(in_year_range("o_orderdate", year))
        .selectExpr("o_custkey AS c_custkey", "o_orderkey", "o_totalprice")
    )
    return join_children(customers, orders, "c_custkey")


def order_line_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join line items to their order, customer and part, and left join their supplier.

    Orders are joined to customers first, which saves one shuffle of the much larger line item table.
    """
    customers = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders").join(
        customers, expr("o_custkey = c_custkey")
    )
    return (
        read_table(spark, data_dir, "lineitem")
        .join(orders, expr("l_orderkey = o_orderkey"))
        .join(read_table(spark, data_dir, "part"), expr("l_partkey = p_partkey"))
        .join(
            read_table(spark, data_dir, "supplier"),
            expr("l_suppkey = s_suppkey"),
            "left",
        )
        .selectExpr(
            "l_orderkey",
            "l_linenumber",
            "o_orderdate",
            "o_orderstatus",
            "c_name",
            "p_name",
            "s_name",
            "l_quantity",
            "l_quantity * p_retailprice AS total_price",
        )
    )


def customer_set_comparison(
    spark: SparkSession, data_dir: str, first: int = 1999, second: int = 2000
) -> DataFrame:
    """Compare the customers of two years using UNION, INTERSECT, EXCEPT and null-aware NOT IN.

    The first three treat a null customer key like any other value. Following SQL semantics, NOT IN returns
    no rows if any order in the second year has a null customer key.
    """
    in_first_year = in_year_range("o_orderdate", first)
    in_second_year = in_year_range("o_orderdate", second)
    orders = read_table(spark, data_dir, "orders")
    in_first_set = col("in_first")
    in_second_set = col("in_second")
    operations = {
        "union": in_first_set | in_second_set,
        "intersect": in_first_set & in_second_set,
        "except": in_first_set & ~in_second_set,
        "not_in": in_first_set
        & ~in_second_set
        & nulls_allow_not_in(
            "o_custkey", orders.filter(in_second_year).select("o_custkey")
        ),
    }
    memberships = explode(
        array(
            *[when(is_member, operation) for operation, is_member in operations.items()]
        )
    )
    return (
        orders.filter(in_first_year | in_second_year)
        .groupBy("o_custkey")
        .agg(bool_or(in_first_year), bool_or(in_second_year), count("*"))
        .toDF("o_custkey", "in_first", "in_second", "order_count")
        .select(memberships.alias("operation"), "o_custkey", "order_count")
        .filter(isnotnull("operation"))
    )


def trading_partner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names of all customers and suppliers. Null names appear as a single row."""
    customers = read_table(spark, data_dir, "customer").select(
        col("c_name").alias("partner_name")
    )
    return customers.union(
        read_table(spark, data_dir, "supplier").select("s_name")
    ).distinct()


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no line items."""
    line_order_keys = read_table(spark, data_dir, "lineitem").select("l_orderkey")
    return not_in(read_table(spark, data_dir, "orders"), "o_orderkey", line_order_keys)


def unordered_pair_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line items as undirected edges, keeping the shortest edge per pair of nodes.

    The part and supplier keys are the node ids, and the quantity is the distance. `link_count` is the number of
    line items for that pair.
    """
    edges = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_partkey AS place1", "l_suppkey AS place2", "l_quantity AS distance"
    )
    return deduplicate_undirected_edges(edges, "place1", "place2", "distance")


def reverse_ids_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign part ids in reverse order within each part type.

    The part with a type's lowest id gets the highest as `reversed_key`, and so on. Each type keeps the
    same set of ids.
    """
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_name", "p_type")
    return reverse_within_group(parts, "p_partkey", ["p_type"], "reversed_key")
