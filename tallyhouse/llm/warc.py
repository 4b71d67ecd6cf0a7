"""Write WARC archives, make single-stream gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
`normalise_archives` pays that cost once, rewriting each record as a separate gzip member and storing its offset in a
sidecar index. Tasks can then read a file in parallel, and filtering the index limits reads to the matching records.

Tasks open the files through Arrow, so a folder may be on a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.staging import store
from tallyhouse.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    read_records,
    split_into_members,
)
from tallyhouse.llm.workers import CHUNK_BYTES, Batches, map_batches
from tallyhouse.sources.files import SharedFolder
from tallyhouse.sources.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
RECORD_SCHEMA = """record_type string, record_id string, refers_to string, page_id bigint, url string,
    payload binary, payload_bytes bigint, payload_digest string"""
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Adjacent records are read together in stripes of roughly this many compressed bytes.
STRIPE_BYTES = 4 * 2**20
STRIPES_PER_TASK = 8


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    capture_time: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page to single-stream gzip archives in a new `folder`.

    The payload is the UTF-8 encoded `html`, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the lowest `page_id` gets a response record and the others get revisit records that
    refer to it. Rows tied on that id and rows with a null id are all written as responses. A null `url` becomes
    `about:blank`, and spaces and line breaks in URLs are percent-encoded. Payloads are never truncated. Other
    columns are ignored, and empty input produces no records.
    """
    html = coalesce(col("html").cast("string"), lit(""))
    page_id = col("page_id").cast("long").alias("page_id")
    hashed = pages.select(
        page_id, "url", html.alias("html"), sha2(html, 256).alias("digest")
    )
    groups = hashed.where(octet_length("html") >= min_revisit_bytes).groupBy("digest")
    duplicates = groups.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    ).where(col("copies") > 1)
    joined = hashed.join(
        store(duplicates.drop("copies"), row_size=lit(3)).lookup(), "digest", "left"
    )
    joined.select(_build_record(capture_time)).write.text(
        folder, compression="gzip", lineSep=RECORD_END.decode()
    )


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite each `*.gz` archive in `source` to `target`, with one gzip member per record and a sidecar index.

    Returns one row per file: its `source`, the new `archive` name, the number of `records` and any `error`. Corrupt
    or non-WARC files report only the error and are not published. Record bytes are preserved, and multi-member
    input is also accepted. An empty file produces an empty archive, and an empty folder produces no rows.

    Files are moved to their final names only when complete, with the index last. Task retries write identical
    bytes, so the job is idempotent and tolerates executor loss.
    """
    if SharedFolder(spark, source).uri() == SharedFolder(spark, target).uri():
        raise ValueError("The archives cannot be rewritten in place")
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )
    paths = files.select(col("_metadata.file_path").alias("path"))
    SharedFolder(spark, target).create()
    func = partial(_normalise_batches, SharedFolder(spark, target).uri())
    return materialize(
        map_batches(
            paths, func, "source string, archive string, records bigint, error string"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, returning one row per record."""
    return spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by rows from `read_index` into a DataFrame with `RECORD_SCHEMA`.

    The payload is the content block without any HTTP header. Its size and SHA-256 are computed from the bytes read,
    so revisit records report those of an empty payload; see `resolve_revisits`.
    """
    spark = index.sparkSession
    members = index.select("archive", "offset", "length")
    num_stripes = (members.agg(F.sum("length")).first()[0] or 0) // STRIPE_BYTES + 1
    num_partitions = max(
        min(num_stripes, spark.sparkContext.defaultParallelism),
        num_stripes // STRIPES_PER_TASK,
    )
    partitioned = members.repartition(
        num_partitions, "archive", floor(col("offset") / STRIPE_BYTES)
    )
    func = partial(
        _fetch_records,
        SharedFolder(spark, folder).uri(),
        to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)),
    )
    return map_batches(
        partitioned.sortWithinPartitions("archive", "offset"), func, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` with revisits resolved.

    A revisit takes the size, digest and page id (as `refers_to`) of its response, or nulls if the response is missing.
    """
    payload_cols = ["payload_bytes", "payload_digest"]
    staged = store(
        records.select(
            "page_id", *payload_cols, "record_type", "record_id", "refers_to"
        ),
        row_size=lit(8),
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = staged.rows.where(~is_revisit)
    revisits = staged.rows.where(is_revisit).drop(*payload_cols)
    targets = originals.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original"),
        *payload_cols,
    )
    resolved = revisits.join(
        staged.lookup_within(targets.distinct()), "refers_to", "left"
    )
    combined = originals.unionByName(resolved, allowMissingColumns=True)
    return combined.select(
        "page_id", *payload_cols, "record_type", col("original").alias("refers_to")
    )


def _build_record(capture_time: str) -> Column:
    """Build the WARC record for a page, without the terminating blank lines."""
    is_revisit = col("page_id") > col("original")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("html"),
    }
    block = concat(
        _build_header("HTTP/1.1 200 OK", http_fields),
        when(is_revisit, "").otherwise(col("html")),
    )
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in " \r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": capture_time,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(block),
    }
    return concat(_build_header("WARC/1.1", fields), block)


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a WARC or HTTP header, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can reference its response without a lookup."""
    name_hash = sha2(concat_ws(" ", page_id_col, "digest"), 256)
    return regexp_replace(
        name_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _normalise_batches(target: str, batches: Batches) -> Batches:
    target_fs, target_path = _locate(target)
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        source_fs, path = _locate(source)
        name = re.sub(r"\.txt\.gz$", ".warc.gz", path.rpartition("/")[2])
        try:
            with (
                source_fs.open_input_stream(
                    path, compression=None, buffer_size=CHUNK_BYTES
                ) as stream,
                _atomic_write(target_fs, target_path, name + INDEX_SUFFIX) as index,
                _atomic_write(target_fs, target_path, name) as archive,
            ):
                result = name, split_into_members(stream, archive, index, name), None
        except (CorruptArchiveError, gzip.BadGzipFile, EOFError, zlib.error) as exc:
            result = None, None, str(exc)
        data_types = pa.string(), pa.string(), pa.int64(), pa.string()
        columns = [
            pa.array([value], data_type)
            for value, data_type in zip((source, *result), data_types)
        ]
        yield pa.record_batch(columns, ["source", "archive", "records", "error"])


@contextmanager
def _atomic_write(files: FileSystem, folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, and rename it to `name` on success."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    stream = files.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        files.delete_file(temp_path)
        raise
    files.move(temp_path, f"{folder}/{name}")


def _fetch_records(folder: str, schema: pa.Schema, batches: Batches) -> Batches:
    fs, path = _locate(folder)
    rows, buffered_bytes = [], 0
    for name, entries in groupby(
        (entry for batch in batches for entry in batch.to_pylist()),
        itemgetter("archive"),
    ):
        with fs.open_input_file(f"{path}/{name}") as archive:
            for entry in entries:
                rows.append(
                    _parse_member(archive.read_at(entry["length"], entry["offset"]))
                )
                buffered_bytes += entry["length"] + rows[-1]["payload_bytes"]
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_member(member: bytes) -> dict:
    record = next(read_records(io.BytesIO(zlib.decompress(member, wbits=31))))
    fields = record.fields
    payload = b"".join(record.block)
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
