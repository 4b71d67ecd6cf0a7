"""Operations on trees stored as adjacency lists, with a parent id on each row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull

from tallyhouse.sources.scratch import materialize_with_metrics

JUMPS_PER_PASS = 3


def find_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the `root` and `depth` (0 for a root) of each node. Ids in `node_col` must be unique.

    A root has a null parent. Nodes whose ancestor chain ends at an unknown id or in a cycle are omitted.

    Uses pointer jumping: each node points to an ancestor and follows three more pointers per pass. The distance
    covered grows fourfold, so a chain of a million nodes needs ten passes. Each pass is materialized to shared
    storage, and only unresolved nodes enter the next. Depths in a tree are contiguous, so once no resolved node
    is at the maximum depth a pass could reach, the remaining nodes cannot have a root.
    """
    initial = df.select(
        col(node_col).alias("node"),
        coalesce(parent_col, node_col).alias("ancestor"),
        isnotnull(parent_col).cast("bigint").alias("distance"),
        isnull(parent_col).alias("rooted"),
    )
    resolved = initial.filter("rooted")
    pending = initial.filter("NOT rooted")
    pointers = initial
    max_distance = 1
    while True:
        for _ in range(JUMPS_PER_PASS):
            pending = _jump_pointers(pending, pointers)
        max_distance *= JUMPS_PER_PASS + 1
        updated, metrics = materialize_with_metrics(
            pending,
            unfinished=expr("count_if(NOT rooted)"),
            deepest=expr("max(IF(rooted, distance, 0))"),
        )
        pointers = resolved.union(updated)
        resolved = resolved.union(updated.filter("rooted"))
        pending = updated.filter("NOT rooted")
        if not metrics["unfinished"] or metrics["deepest"] < max_distance - 1:
            return resolved.selectExpr(
                f"node AS `{node_col}`", "ancestor AS root", "int(distance) AS depth"
            )


def _jump_pointers(pending: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each node's pointer with its ancestor's. Roots point to themselves; orphaned nodes are dropped."""
    next_pointers = pointers.toDF("ancestor", "next_ancestor", "further", "next_rooted")
    return pending.join(next_pointers, "ancestor").selectExpr(
        "node",
        "next_ancestor AS ancestor",
        "distance + further AS distance",
        "next_rooted AS rooted",
    )
