"""Pack tokenised documents into fixed-length training sequences."""

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from tallyhouse.llm.cutting_stock import Pattern, plan_patterns
from tallyhouse.llm.staging import store
from tallyhouse.llm.tokens import ID_BYTES, TokenEncoder, pack_ids
from tallyhouse.llm.workers import (
    Batches,
    map_batches,
    iter_text_chunks,
    valid_utf8_text,
)
from tallyhouse.sources.scratch import materialize

PIECE_COLUMNS = ["doc_id", "doc_tokens", "start", "length", "shard", "place"]
SLOT_COLUMNS = ["length", "first_rank", "end_rank", "position", "together", "stride"]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: int = 16,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence of at most `capacity` tokens.

    Each document is tokenised, terminated with `end_id` and split every `capacity` tokens. A linear program selects
    packing patterns from the histogram of piece lengths, and the pieces of each length fill the pattern slots in
    input order. Only the histogram is collected for planning. Patterns that would need more than `max_padding`
    padding tokens are discarded: their pieces are concatenated and split at sequence boundaries instead.

    Returns one row per piece: `doc_id`, `doc_tokens`, `start` within the document, `length`, `sequence_id` and
    `offset` within the sequence (both zero-based and contiguous), and `ids` as little-endian unsigned 32-bit integers.

    A null or empty text yields only `end_id`, and texts are never truncated. All rows are packed, including
    duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    definition = zlib.compress(Path(tokenizer_file).read_bytes(), 1)
    schema = ", ".join([*(f"{name} bigint" for name in PIECE_COLUMNS), "ids binary"])
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )
    pieces = materialize(
        map_batches(texts, partial(_cut, definition, capacity, end_id), schema)
    )

    counts = store(pieces.groupBy("length", "shard").count())
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in counts.rows.groupBy("length").sum("count").collect():
        demand[length] = count
    plan = plan_patterns(demand)
    layout = np.array(
        list(_generate_slots(plan, capacity, max_padding)), np.int64
    ).reshape(-1, len(SLOT_COLUMNS))
    # Safe to broadcast: there are at most a few patterns per length, regardless of corpus size.
    slots = broadcast(
        docs.sparkSession.createDataFrame(pa.table(list(layout.T), SLOT_COLUMNS))
    )

    ranked = pieces.join(
        counts.lookup_within(_compute_shard_offsets(counts.rows)), ["length", "shard"]
    ).join(slots, "length")
    rank = col("earlier") + col("place")
    slot_rank = rank - col("first_rank")
    position = (
        col("position")
        + _div(slot_rank, "together") * col("stride")
        + slot_rank % col("together") * col("length")
    )
    positioned = ranked.filter((slot_rank >= 0) & (rank < col("end_rank"))).withColumn(
        "position", position
    )
    return _split_at_sequence_boundaries(positioned, capacity)


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into `sequence_id`, `n_tokens`, `piece_lengths` and padded `ids`.

    A sequence is padded to `capacity` unless its length is a power of two. `piece_lengths` provides the document
    boundaries needed to build an attention mask.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("parts")
    )
    n_tokens = col("n_tokens")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
        * ID_BYTES
    )
    ids = aggregate("parts", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    return sequences.select(
        "sequence_id",
        n_tokens,
        col("parts.length").alias("piece_lengths"),
        rpad(ids, padded_bytes, lit(pack_ids([pad_id]))).alias("ids"),
    )


def _cut(definition: bytes, capacity: int, end_id: int, batches: Batches) -> Batches:
    """Tokenise and split a partition's documents. `place` indexes the partition's pieces of the same length."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = TokenEncoder(zlib.decompress(definition).decode())
    eos_bytes = pack_ids([end_id])
    partition_id = TaskContext.get().partitionId()
    length_counts = Counter()
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_chunks(batch["text"]):
            rows = []
            for encoded, doc_id in zip(encoder.encode(texts), doc_ids):
                ids = encoded + eos_bytes
                doc_tokens = len(encoded) // ID_BYTES + 1
                for start in range(0, doc_tokens, capacity):
                    length = min(capacity, doc_tokens - start)
                    piece = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    rows.append(
                        (
                            doc_id,
                            doc_tokens,
                            start,
                            length,
                            partition_id,
                            length_counts[length],
                            piece,
                        )
                    )
                    length_counts[length] += 1
            *int_columns, pieces = zip(*rows)
            columns = [
                *(pa.array(values, pa.int64()) for values in int_columns),
                pa.array(pieces, pa.binary()),
            ]
            yield pa.record_batch(columns, [*PIECE_COLUMNS, "ids"])


def _generate_slots(
    plan: Counter[Pattern], capacity: int, max_padding: int
) -> Iterator[tuple]:
    """Yield `SLOT_COLUMNS` rows that map rank ranges to global token positions across all sequences.

    Starting at `position`, a range's pieces are laid out in contiguous groups of `together`, one group every
    `stride` tokens.
    """
    position = 0
    next_rank = Counter()
    leftover_counts = Counter()
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        runs = [(length, len(list(group))) for length, group in groupby(pattern)]
        if capacity - sum(pattern) > max_padding:
            leftover_counts.update(
                {length: copies * n_sequences for length, copies in runs}
            )
            continue
        offset = 0
        for length, copies in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * n_sequences, position + offset, copies, capacity
            next_rank[length] += copies * n_sequences
            offset += copies * length
        position += n_sequences * capacity
    for length, count in leftover_counts.items():
        yield length, next_rank[length], next_rank[length] + count, position, 1, length
        position += count * length


def _compute_shard_offsets(counts: DataFrame) -> DataFrame:
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    return counts.select(
        "length", "shard", (running_total - col("count")).alias("earlier")
    )


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting pieces that cross a sequence boundary."""
    head_length = least("length", capacity - col("position") % capacity)
    segments = array(
        struct(lit(0).cast("long").alias("skip"), head_length.alias("taken")),
        struct(head_length.alias("skip"), (col("length") - head_length).alias("taken")),
    )
    segment_start = col("skip")
    segment_length = col("taken")
    position = col("position") + segment_start
    exploded = pieces.select("*", inline(segments)).filter(segment_length > 0)
    return exploded.select(
        "doc_id",
        "doc_tokens",
        (col("start") + segment_start).alias("start"),
        segment_length.alias("length"),
        _div(position, lit(capacity)).alias("sequence_id"),
        (position % capacity).alias("offset"),
        substring(
            "ids",
            (segment_start * ID_BYTES + 1).cast("int"),
            (segment_length * ID_BYTES).cast("int"),
        ).alias("ids"),
    )


def _div(dividend: Column, divisor: Column | str) -> Column:
    return call_function("div", dividend, divisor)
