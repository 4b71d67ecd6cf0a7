"""Stage intermediate tables in the shared checkpoint directory and choose a join strategy from their size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from tallyhouse.llm.memory import release_freed_memory
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

BROADCAST_SIZE = 500_000


@dataclass(frozen=True)
class StagedTable:
    """A DataFrame materialised to shared storage, with its optionally weighted row count."""

    rows: DataFrame
    size: int

    def lookup(self) -> DataFrame:
        """Return the table for use as the lookup side of a join.

        A small table is broadcast. A large one is read from storage, which gives both sides of the join a plain
        shuffle and lets adaptive query execution split skewed partitions.
        """
        return broadcast(self.rows) if self.size <= BROADCAST_SIZE else self.rows

    def lookup_within(self, derived_df: DataFrame) -> DataFrame:
        """Like `lookup`, for a table with at most two rows per staged row. Small tables skip materialisation."""
        return (
            broadcast(derived_df)
            if self.size <= BROADCAST_SIZE
            else materialize(derived_df)
        )


def store(df: DataFrame, row_size: Column | None = None) -> StagedTable:
    """Materialise `df` and count its rows. Use `row_size` to give wide rows more weight in the count."""
    staged_df, metrics = materialize_with_metrics(
        df, size=count("*") if row_size is None else F.sum(row_size)
    )
    release_freed_memory(df.sparkSession)
    return StagedTable(staged_df, metrics["size"] or 0)
