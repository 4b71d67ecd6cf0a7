"""Run NumPy code in Spark tasks on chunks of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.sources.files import SharedFolder
from tallyhouse.sources.scratch import get_checkpoint_root

CHUNK_BYTES = 2**21
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, without requiring this library to be installed on the executors."""
    _prepare_executors(df.sparkSession)

    def process_batches(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], schema_ddl: str
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, returning a struct that matches `schema_ddl`.

    `func` receives complete texts in chunks of about `CHUNK_BYTES`, with nulls replaced by empty strings. It must
    return one array or list per field.
    """
    _prepare_executors(spark)
    schema = StructType.fromDDL(schema_ddl)
    struct_type = to_arrow_type(schema)

    def to_struct_array(values: Sequence) -> pa.Array:
        arrays = [
            (
                value.cast(field.type)
                if isinstance(value, pa.Array)
                else pa.array(value, field.type)
            )
            for value, field in zip(values, struct_type, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(struct_type))

    @arrow_udf(schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = [to_struct_array(func(chunk)) for chunk in iter_text_chunks(texts)]
        _release_memory()
        return pa.chunked_array(results, struct_type).combine_chunks()

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return process_texts.asNondeterministic()(valid_utf8_text())


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(col("text").cast("string"))


def iter_text_chunks(
    texts: pa.Array, piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `piece_bytes` without splitting a text. Nulls become empty strings."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = run_starts((np.cumsum(lengths) - lengths) // piece_bytes)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end].fill_null("")


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `key` into tables of about `piece_bytes`, keeping each key's rows together."""
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches(
            [batch] if remainder is None else [*remainder.to_batches(), batch]
        )
        key_starts = run_starts(table[key].to_numpy())
        rows_per_chunk = max(1, piece_bytes * len(table) // max(1, table.nbytes))
        boundaries = np.union1d(
            key_starts[run_starts(key_starts // rows_per_chunk)], key_starts[-1:]
        )
        yield from (table[start:end] for start, end in zip(boundaries, boundaries[1:]))
        remainder = table[boundaries[-1] :] if len(boundaries) else None
    if remainder is not None:
        yield remainder


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, end) ranges into parallel arrays of range indices and integer values."""
    counts = ends - starts
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(len(range_ids)) + (ends - np.cumsum(counts))[range_ids]


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across stages and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def _prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the Arrow batch size unless it is already configured.

    The limit matters because several copies of a batch of long texts are held off-heap and in the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, 2 * CHUNK_BYTES)
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path, source in _iter_source_files(
            resources.files("tallyhouse"), "tallyhouse"
        ):
            archive.writestr(path, source)
    name = f"tallyhouse-code-{uuid.uuid4().hex}"
    folder = SharedFolder(
        spark, SharedFolder(spark, get_checkpoint_root(spark)).create_temporary(name)
    )
    folder.write(f"{name}.zip", content=zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder.uri(f"{name}.zip"))


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
