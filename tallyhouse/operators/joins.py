"""Many-to-one joins and DataFrame equivalents of SQL subqueries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from tallyhouse.functions.columns import (
    ColumnOrName,
    as_column,
    is_true,
    alias_columns,
    all_not_null,
)

JoinKeys = Sequence[str] | Mapping[str, str]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to a `lookup_df` that is already grouped by the join keys, adding its non-key columns.

    `on` lists shared join keys, or maps keys in `df` to keys in `lookup_df`. Null keys only match
    if `match_nulls` is set.

    Spark broadcasts `lookup_df` if it is small. Otherwise, adaptive query execution (AQE) splits skewed keys
    in `df` across tasks, but only if both sides read directly from a shuffle. A plain join to a table just
    grouped by the same key does not qualify. Null-safe equality partitions differently from any grouping,
    so this join always qualifies. A plain join is sufficient for a lookup table read from files.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {right_key: f"_key_{right_key}" for right_key in key_map.values()}
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*aliases))
        if how in ("inner", "left_semi"):
            df = df.filter(all_not_null(*key_map))
    key_conditions = [
        equal_null(left_key, aliases[right_key])
        for left_key, right_key in key_map.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), key_conditions, how).drop(
        *aliases.values()
    )


def natural_join(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on all columns with matching names, like SQL's NATURAL JOIN. The join keys come first in the result.

    Raises ValueError if there are no common columns, whereas SQL would fall back to a cross join.
    """
    right_cols = {name.lower() for name in right_df.columns}
    common_cols = [name for name in left_df.columns if name.lower() in right_cols]
    if not common_cols:
        raise ValueError("A natural join needs a column that both tables have.")
    return left_df.join(right_df, common_cols, how)


def scalar_lookup(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, value_col: str
) -> DataFrame:
    """Look up `value_col` with scalar subquery semantics: null for no match, an error for multiple matches."""
    keys = list(on.values() if isinstance(on, Mapping) else on)
    grouped_df = lookup_df.groupBy(*keys).agg(
        F.max(value_col).alias(value_col), count("*").alias("_matches")
    )
    multiple_rows_error = raise_error(
        f"The lookup of {value_col} found more than one row."
    )
    scalar_value = when(col("_matches") > 1, multiple_rows_error).otherwise(
        col(value_col)
    )
    return (
        lookup(df, grouped_df, on).withColumn(value_col, scalar_value).drop("_matches")
    )


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` indicating whether the row's key exists in `lookup_df`, which may have duplicates."""
    keys_df = lookup_df.select(
        *(on.values() if isinstance(on, Mapping) else on)
    ).distinct()
    return lookup(df, keys_df.withColumn(output_col, lit(True)), on).withColumn(
        output_col, isnotnull(output_col)
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Add group-level aggregates to each row, treating null as a regular key value.

    Equivalent to aggregating over a window partition, but avoids shuffling an entire group to a single task.
    """
    return lookup(
        df, df.groupBy(*by).agg(*alias_columns(aggregations)), by, match_nulls=True
    )


def join_parent(
    df: DataFrame,
    id_col: str,
    parent_col: str,
    how: str = "left",
    **columns: ColumnOrName,
) -> DataFrame:
    """Add columns from each row's parent by self-joining `parent_col` to the unique `id_col`."""
    return df.join(
        df.select(col(id_col).alias(parent_col), *alias_columns(columns)),
        parent_col,
        how,
    ).select(*df.columns, *columns)


def join_children(parents_df: DataFrame, children_df: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join on `key`, which must be unique in `parents_df`.

    Spark cannot split a skewed key on the right side of a left join, so this uses an inner join and then
    unions in the parents that have no children.
    """
    unmatched_df = parents_df.join(children_df.select(key).distinct(), key, "left_anti")
    return unmatched_df.unionByName(
        children_df.join(parents_df, key), allowMissingColumns=True
    )


def nulls_allow_not_in(column: str, values_df: DataFrame) -> Column:
    """Return the null check for `column NOT IN (values)`: true if `values_df` is empty or neither side has a null."""
    (value_col,) = values_df.columns
    has_null = values_df.agg(bool_or(isnull(value_col))).scalar()
    return isnull(has_null) | (~has_null & isnotnull(column))


def not_in(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Filter by SQL's `column NOT IN (values)` without Spark's forced broadcast of the single-column `values_df`.

    Returns all rows if `values_df` is empty and none if it contains a null. Otherwise, null keys are dropped.
    """
    (value_col,) = values_df.columns
    return lookup(
        df.filter(nulls_allow_not_in(column, values_df)),
        values_df.distinct(),
        {column: value_col},
        "left_anti",
    )


def exceeds_any(column: ColumnOrName, values_df: DataFrame) -> Column:
    """Evaluate SQL's `column > ANY (values)` against a single-column DataFrame, treating a null result as false."""
    (value_col,) = values_df.columns
    return is_true(as_column(column) > values_df.agg(F.min(value_col)).scalar())


def exceeds_all(column: ColumnOrName, values_df: DataFrame) -> Column:
    """Evaluate SQL's `column > ALL (values)` with null as false: true for no values, false if any value is null."""
    (value_col,) = values_df.columns
    stats_expr = struct(
        F.max(value_col).alias("top"), bool_or(isnull(value_col)).alias("has_null")
    )
    stats = values_df.agg(stats_expr).scalar()
    return isnull(stats["has_null"]) | is_true(
        ~stats["has_null"] & (as_column(column) > stats["top"])
    )
