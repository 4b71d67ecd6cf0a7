"""Versioned Parquet tables whose writes are atomic and safe to retry.

Nothing is overwritten. Each write goes to a new numbered folder under the table's name and is committed
only once Spark has written its `_SUCCESS` marker there:

    orders/00000001-replace/            full snapshot
    orders/00000002-append-week_07/     rows appended with the change id "week_07"

A table consists of its last committed `replace` and the committed `append`s after it. An interrupted write is
therefore invisible to readers, a table can be rebuilt from itself, and a DataFrame that was read earlier keeps
its snapshot. Only one application at a time may write to a table.
"""

import logging
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import SharedFolder
from tallyhouse.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
CHANGE_ID_PATTERN = r"[\w.-]+"
VERSION_FOLDER_PATTERN = re.compile(
    rf"(\d{{8}})-(replace|append|drop)(?:-({CHANGE_ID_PATTERN}))?"
)


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a single write to a table."""

    folder: str
    number: int
    action: str
    change_id: str | None


class TableStore:
    """Manage the tables under one folder. Without `root`, they are temporary and deleted on application exit.

    A write with a `change_id` is skipped if that change is already committed to the table, which
    makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = SharedFolder(spark, root or create_scratch_folder(spark))
        self._schemas: dict[str, StructType] = {}

    def tables(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        return sorted(filter(self.exists, self.folder.matching("*")))

    def exists(self, name: str) -> bool:
        """Return whether the table has been written and not dropped since."""
        return bool(self.live_folders(name))

    def read(self, name: str, as_of_change: str | None = None) -> DataFrame:
        """Read the current table, or its snapshot immediately after the write with the given change id."""
        paths = self.live_folders(name, as_of_change)
        if not paths:
            description = (
                f"{name!r} with the change {as_of_change!r}"
                if as_of_change
                else repr(name)
            )
            raise LookupError(f"There is no table {description} in {self.folder.path}.")
        schema = self._schemas.get(paths[-1])
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def replacements(self, name: str) -> Iterator[DataFrame]:
        """Return the snapshot written by each committed `replace`, newest first."""
        folders = (
            version.folder
            for version in self._history(name)
            if version.action == "replace"
        )
        return (
            self.spark.read.parquet(self.folder.child(name, folder))
            for folder in folders
        )

    def replace(
        self, name: str, rows: DataFrame, change_id: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with `rows`, and return the table."""
        self._write(name, "replace", rows, change_id)
        return self.read(name)

    def replace_all(
        self, tables: Mapping[str, DataFrame], change_id: str | None = None
    ) -> dict[str, DataFrame]:
        """Replace several tables concurrently, each atomically, and return them keyed by name."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name], change_id), tables
        )
        return dict(zip(tables, stored_dfs))

    def append(
        self,
        name: str,
        rows: DataFrame,
        change_id: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Append `rows`, which must match the table's schema, and return the table. `options` go to the Parquet writer."""
        if (
            self.exists(name)
            and (stored_dtypes := self.read(name).dtypes) != rows.dtypes
        ):
            raise ValueError(
                f"Table {name!r} has the columns {stored_dtypes}, not {rows.dtypes}."
            )
        self._write(name, "append", rows, change_id, **options)
        return self.read(name)

    def publish(
        self, name: str, rows: DataFrame, change_id: str | None = None
    ) -> DataFrame:
        """Replace the table and register it as a temporary view with the same name."""
        df = self.replace(name, rows, change_id)
        df.createOrReplaceTempView(name)
        return df

    def drop(self, name: str) -> None:
        """Drop the table and reset its change id history.

        Files that this store instance wrote for it are deleted. Files from earlier runs only become stale.
        """
        if self.exists(name):
            self.folder.touch(
                name, self._next_folder(name, "drop", None), SUCCESS_MARKER
            )
            for version in self._attempts(name):
                if self._schemas.pop(self.folder.child(name, version.folder), None):
                    self.folder.remove(name, version.folder)
            log.info("%s: dropped", name)

    def holds_change(self, name: str, change_id: str) -> bool:
        """Return whether a write with `change_id` has been committed."""
        if not re.fullmatch(CHANGE_ID_PATTERN, change_id):
            raise ValueError(
                f"A change id holds only letters, digits, '_', '.' and '-', unlike {change_id!r}."
            )
        return any(self._history(name, only_change=change_id))

    def last_change(self, name: str) -> str | None:
        """Return the change id of the table's latest committed write, if it has one."""
        return next((version.change_id for version in self._history(name)), None)

    def live_folders(self, name: str, as_of_change: str | None = None) -> list[str]:
        """Return the Parquet folders that make up the table, oldest first. External tools can read them directly."""
        live_paths: list[str] = []
        for version in self._history(name):
            if live_paths or as_of_change in (None, version.change_id):
                live_paths.insert(0, self.folder.child(name, version.folder))
                if version.action == "replace":
                    break
        return live_paths

    def stale_folders(self, name: str) -> list[str]:
        """Return the superseded and uncommitted folders, oldest first. A retention job may remove them."""
        live_paths = set(self.live_folders(name))
        paths = (
            self.folder.child(name, version.folder) for version in self._attempts(name)
        )
        return sorted(path for path in paths if path not in live_paths)

    def _write(
        self,
        name: str,
        action: str,
        rows: DataFrame,
        change_id: str | None,
        **options: object,
    ) -> None:
        if change_id is not None and self.holds_change(name, change_id):
            log.info("%s: already holds change %s", name, change_id)
            return
        path = self.folder.child(name, self._next_folder(name, action, change_id))
        rows.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self._schemas[path] = rows.schema
        if log.isEnabledFor(logging.INFO):
            row_count = self.spark.read.schema(rows.schema).parquet(path).count()
            log.info("%s: %s finished with %d rows", name, action, row_count)

    def _attempts(
        self, name: str, only_change: str | None = None
    ) -> Iterator[TableVersion]:
        """Return all attempted writes, newest first. `only_change` filters to drops and writes with that change id."""
        suffix_glob = (
            f"{{drop,replace-{only_change},append-{only_change}}}"
            if only_change
            else "*"
        )
        matches = map(
            VERSION_FOLDER_PATTERN.fullmatch,
            self.folder.matching(name, f"????????-{suffix_glob}"),
        )
        return (
            TableVersion(match[0], int(match[1]), match[2], match[3])
            for match in matches
            if match
        )

    def _history(
        self, name: str, only_change: str | None = None
    ) -> Iterator[TableVersion]:
        """Yield the writes committed since the table was last dropped, newest first.

        Success markers are checked lazily, which matters once a stream has written many micro-batches.
        """
        for version in self._attempts(name, only_change):
            if self.folder.exists(name, version.folder, SUCCESS_MARKER):
                if version.action == "drop":
                    return
                yield version

    def _next_folder(self, name: str, action: str, change_id: str | None) -> str:
        next_version = next((version.number for version in self._attempts(name)), 0) + 1
        return "-".join(filter(None, [f"{next_version:08d}", action, change_id]))
