"""Read uploaded text files as rows of `file_name`, `block`, `line_no` and `line`.

A feed is all the files of one kind. They are stored either in the folder `<data_dir>/uploads/<feed>/` or,
already split into lines, in the table `uploads`. Parsers handle both the same way.

A large file is read as many blocks in parallel, and a task cannot know how many lines precede its block. So `line_no`
is relative to the `block`, identified by its byte offset. `resolve_file_line_numbers` computes absolute line numbers.
"""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    decode,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import SharedFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

UPLOADS_TABLE = "uploads"
LINE_SCHEMA = "file_name string, block bigint, line_no bigint, line string"


def read_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    *,
    header: bool = False,
    whole_files: bool = False,
) -> DataFrame:
    """Read a feed's lines, skipping the first line of each file if `header` is set. A missing feed yields no rows.

    With `whole_files`, a file is one record even if it spans several lines, as a JSON array may. Lines of files
    without a header are not numbered, and have a null `line_no`.
    """
    folder = SharedFolder(spark, data_dir)
    if not folder.exists(UPLOADS_TABLE):
        uploads_df = read_table(spark, data_dir, UPLOADS_TABLE).filter(
            col("feed") == feed
        )
        lines_df = uploads_df.selectExpr("file_name", "0L AS block", "line_no", "line")
    elif not folder.exists(UPLOADS_TABLE, feed):
        lines_df = spark.range(0).select(
            inline(array().cast(f"array<struct<{LINE_SCHEMA}>>"))
        )
    elif whole_files:
        lines_df = read_whole_files(spark, folder.child(UPLOADS_TABLE, feed))
    else:
        lines_df = read_lines(spark, folder.child(UPLOADS_TABLE, feed), counted=header)
    return lines_df.filter("block > 0 OR line_no > 1") if header else lines_df


def read_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8", counted: bool = True
) -> DataFrame:
    """Read the lines of the text files under `path` in one scan, without a shuffle. Only a line feed ends a line.

    `encoding` must be ASCII-compatible, like ISO-8859-1. Bytes that are not valid UTF-8 become the replacement
    character.
    """

    def number_lines_within_blocks(batches):
        """Number lines per block. A task may read several blocks, and no Spark expression exposes their boundaries."""
        current_block, line_count = None, 0
        for batch in batches:
            block_ends = np.union1d(
                *(
                    pc.run_end_encode(batch[name]).run_ends
                    for name in ("file_name", "block")
                )
            )
            for start, end in zip([0, *block_ends], block_ends):
                block = batch["file_name"][start], batch["block"][start]
                offset = line_count if block == current_block else 0
                current_block = block
                line_count = offset + int(end - start)
                yield batch[start:end].set_column(
                    2, "line_no", np.arange(offset + 1, line_count + 1)
                )

    text = (
        make_valid_utf8("value")
        if encoding == "UTF-8"
        else decode(col("value").cast("binary"), encoding)
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        lit(None).cast("bigint").alias("line_no"),
        text.alias("line"),
    )
    return (
        lines_df.mapInArrow(number_lines_within_blocks, LINE_SCHEMA)
        if counted
        else lines_df
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file under `path` as one row, with its full contents as line 1."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_name",
        "0L AS block",
        "1L AS line_no",
        "value AS line",
    )


def resolve_file_line_numbers(lines_df: DataFrame, note_column: str) -> DataFrame:
    """Return `file_name`, the absolute `line_no` and `note_column` for lines where `note_column` is not null.

    All other lines are aggregated to one count per block before the shuffle.
    """
    flagged_line_no = when(isnotnull(note_column), col("line_no")).alias("line_no")
    counts_df = materialize(
        lines_df.groupBy("file_name", "block", flagged_line_no, note_column).agg(
            F.max("line_no").alias("count")
        )
    )
    blocks_df = counts_df.groupBy("file_name", "block").agg(
        F.max("count").alias("count")
    )
    offset = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("count")
    offsets_df = blocks_df.select(
        "file_name",
        "block",
        offset.cast(lines_df.schema["line_no"].dataType).alias("earlier"),
    )
    joined_df = lookup(
        counts_df.filter(isnotnull(note_column)), offsets_df, ["file_name", "block"]
    )
    return joined_df.select(
        "file_name", (col("line_no") + col("earlier")).alias("line_no"), note_column
    )
