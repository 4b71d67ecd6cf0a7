"""Distributed connected components for graphs of any size, using DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    when,
)

from tallyhouse.llm.staging import StagedTable, store
from tallyhouse.sources.scratch import materialize_with_metrics

EDGES_PER_TASK = 250_000


def connected_components(edges_df: DataFrame) -> StagedTable:
    """Label each node with the minimum node ID in its component, returning (node, component) rows.

    `edges_df` has two integer columns. Each component's minimum node is omitted from the output. Each iteration
    hooks every node to its smallest neighbour, moves its other edges there and halves the tree depth, so the
    iteration count is logarithmic in the diameter and the edge count never grows. A node's edges are never
    collected into a single task.
    """
    pairs_df = edges_df.toDF("one", "other").filter(col("one") != col("other"))
    edges = store(pairs_df.select(*_orient_edges()).distinct())
    changed = edges.size > 0
    while changed:
        contracted_df = _contract_edges(edges).coalesce(
            1 + edges.size // EDGES_PER_TASK
        )
        materialized_df, metrics = materialize_with_metrics(
            contracted_df, size=count("*"), moved=bool_or("moved")
        )
        edges = StagedTable(materialized_df.drop("moved"), metrics["size"])
        changed = metrics["moved"]
    return edges


def merge_components(components: StagedTable, edges_df: DataFrame) -> StagedTable:
    """Update existing components with additional edges."""
    new_edges = store(edges_df)
    return (
        connected_components(components.rows.union(new_edges.rows))
        if new_edges.size
        else components
    )


def with_component_id(
    df: DataFrame, node_col: str, components: StagedTable
) -> DataFrame:
    """Add a `component` column for the nodes in `node_col`. An isolated node is its own component."""
    labelled_df = df.join(
        components.lookup().toDF(node_col, "component"), node_col, "left"
    )
    return labelled_df.withColumn("component", coalesce("component", node_col))


def _contract_edges(edges: StagedTable) -> DataFrame:
    parents_df = edges.lookup_within(
        edges.rows.groupBy("node").agg(F.min("component").alias("parent"))
    )
    joined_df = edges.rows.join(parents_df, "node").join(
        parents_df.toDF("component", "beyond"), "component", "left"
    )
    is_parent_edge = col("component") == col("parent")
    pairs_df = joined_df.select(
        when(is_parent_edge, col("node")).otherwise(col("parent")).alias("one"),
        coalesce("beyond", "component").alias("other"),
        (~is_parent_edge | isnotnull("beyond")).alias("moved"),
    )
    return (
        pairs_df.filter(col("one") != col("other"))
        .groupBy(*_orient_edges())
        .agg(bool_or("moved").alias("moved"))
    )


def _orient_edges() -> tuple[Column, Column]:
    return greatest("one", "other").alias("node"), least("one", "other").alias(
        "component"
    )
