"""Streaming sink that upserts micro-batches into a stored table by key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.store import TableStore

COMPACTION_THRESHOLD = 16


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, upserted by each micro-batch.

    All state lives in the table, so executors are stateless and late data is never dropped. To avoid rewriting
    a large table for every small batch, up to `compact_after` parts accumulate and are merged on read before
    the next batch compacts them into one. With `compact_after=1`, every batch rewrites the table.
    """

    store: TableStore
    name: str

    summarize: Callable[[DataFrame], DataFrame]
    """Reduces incoming rows to one row per key in the table's schema."""

    merge: Callable[[DataFrame], DataFrame]
    """Reduces table rows to one per key. Must be commutative and associative."""

    compact_after: int = COMPACTION_THRESHOLD

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        last_change = self.store.last_change(self.name)
        stored_df = self.store.read(self.name, last_change)
        return (
            self.merge(stored_df)
            if len(self.store.live_folders(self.name, last_change)) > 1
            else stored_df
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Atomically upsert a micro-batch into the table. Replaying a committed batch is a no-op."""
        updates_df = self.summarize(batch_df)
        change_id = f"batch_{batch_id}"
        if len(self.store.live_folders(self.name)) < self.compact_after:
            self.store.append(self.name, updates_df, change_id)
        else:
            self.store.replace(
                self.name,
                self.merge(updates_df.unionByName(self.store.read(self.name))),
                change_id,
            )

    def fed_by(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts each micro-batch of a stream. The checkpoint is stored with the table."""
        checkpoint_dir = self.store.folder.child(self.name, "_progress")
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).foreachBatch(self.upsert)
