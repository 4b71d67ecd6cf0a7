"""INSERT, UPDATE, DELETE and ALTER as DataFrame transformations.

Pass the result to `TableStore.replace` or `TableStore.append` to persist it.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import ColumnOrName, is_true, all_not_null
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.operators.numbering import with_row_number


def update_where(df: DataFrame, condition: Column, **assignments: Column) -> DataFrame:
    """Update rows where `condition` is true. All assignments read the original row and preserve column types."""
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def reset_where(
    df: DataFrame, condition: Column, defaults: Mapping[str, object], *columns: str
) -> DataFrame:
    """Reset `columns` to their defaults where `condition` is true. Columns without a default become null."""
    return update_where(
        df, condition, **{name: lit(defaults.get(name)) for name in columns}
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where `condition` is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def with_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Conform `df` to `schema`, filling each missing column with its default, or null if it has none."""
    if unknown_cols := [name for name in df.columns if name not in schema.names]:
        raise ValueError(f"The table has no columns {unknown_cols}.")
    filled = df.withColumns(
        {
            name: lit(defaults.get(name))
            for name in schema.names
            if name not in df.columns
        }
    )
    return filled.select(*[col(field.name).cast(field.dataType) for field in schema])


def with_generated_keys(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName], used_keys: DataFrame
) -> DataFrame:
    """Assign sequential keys by `order_by`, starting after the maximum in single-column `used_keys`, or at 1."""
    max_key = used_keys.agg(coalesce(F.max(*used_keys.columns), lit(0))).scalar()
    return with_row_number(df, name, order_by).withColumn(name, col(name) + max_key)


def with_duplicate_key_flag(
    df: DataFrame, key_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` indicating whether another row has the same non-null key."""
    duplicate_keys = (
        df.filter(all_not_null(*key_cols))
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
    )
    return with_match_flag(df, duplicate_keys, key_cols, name)


def move_column_after(
    df: DataFrame, anchor: str, name: str, value: Column | None = None
) -> DataFrame:
    """Move the column `name` directly after `anchor`. If `value` is given, add or replace the column there."""
    other_cols = [column for column in df.columns if column != name]
    position = other_cols.index(anchor) + 1
    return df.select(
        *other_cols[:position],
        name if value is None else value.alias(name),
        *other_cols[position:],
    )


def cast_columns(df: DataFrame, **types: str) -> DataFrame:
    """Cast columns to the given types. A value that cannot be cast raises an error, regardless of ANSI mode."""

    def cast_or_raise(name: str, data_type: str) -> Column:
        message = concat(
            lit(f"Column {name} cannot become {data_type}: it holds "),
            col(name).cast("string"),
        )
        return when(
            isnotnull(name),
            coalesce(col(name).try_cast(data_type), raise_error(message)),
        )

    return df.withColumns(
        {name: cast_or_raise(name, data_type) for name, data_type in types.items()}
    )


def rename_columns(df: DataFrame, rename_func: Callable[[str], str]) -> DataFrame:
    """Apply `rename_func` to every column name, for example to replace spaces with underscores."""
    names = [rename_func(name) for name in df.columns]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"The new column names are not distinct: {names}.")
    return df.toDF(*names)
