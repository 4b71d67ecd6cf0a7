"""Keys and bounds that lose no pair of lines within an edit distance, as column expressions.

A line is the column `symbols`: one positive integer for each word. A gram is a word with its neighbours. One edit
spoils at most as many grams as a gram has words, which limits how many grams of a line a similar line can lack.
Each line is keyed by its lightest grams, some more than that. Of two similar lines, take the one whose heaviest key
is lighter: its unspoilt keys are keys of the other too. Any weights give the same links. Rare grams are made light,
so that few lines meet by chance, and hardly any under several keys.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    lit,
    posexplode_outer,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

NGRAM_SIZE = 3
WEIGHT_SLOTS = 2**16
# A word that is twice as frequent is so much heavier.
WEIGHT_STEP = 4
# A gram's weight is the sum of its symbols, above that the sum of its words' weights, and above those a mark if it
# is a stock phrase. Such a phrase is frequent even if its words are rare. All three fit into a 32-bit integer.
SYMBOL_BITS = 22
PHRASE_FLAG = 2**30
MAX_WORD_WEIGHT = ((PHRASE_FLAG >> SYMBOL_BITS) - 1) // NGRAM_SIZE
# The sample's most frequent grams get that mark, if so many of its lines hold them. They are kept in a bit table.
MAX_PHRASES = 30_000
MIN_PHRASE_LINES = 2
BITMAP_SLOTS = 2**20
# A line has so many keys more than edits can spoil, and one further for every so many words.
EXTRA_KEYS = 2
WORDS_PER_EXTRA_KEY = 16
# A key is the top bits of a gram's hash, and below those a mark if it is common. Followed by a serial number, such a
# key compresses well.
HASH_BITS = 40
COMMON_FLAG = 1
# The sample's most frequent keys get that mark, if it holds them so often. They are kept in a bit table too.
MAX_COMMON_KEYS = 4_000
MIN_COMMON_KEY_COUNT = 5
MASK_COLUMNS = [f"mask{number}" for number in range(8)]


@dataclass(frozen=True)
class GramKeys:
    """Keys, several of which two different lines share if their edits leave `percent` of the longer one."""

    percent: int
    weights: tuple[int, ...]
    phrases: tuple[int, ...] = ()
    common: tuple[int, ...] = ()

    @classmethod
    def fit(cls, sample: DataFrame, percent: int) -> "GramKeys":
        """Learn from some lines which words and keys are frequent."""
        slots = sample.select(explode("symbols").alias("symbol")).groupBy(
            col("symbol") % WEIGHT_SLOTS
        )
        counts = dict(slots.count().collect())
        # Slot 0 also stands for the ends of a line, which every line has.
        counts[0] = max(counts.values(), default=0)
        weights = (
            int(WEIGHT_STEP * math.log2(counts.get(slot, 0) + 1))
            for slot in range(WEIGHT_SLOTS)
        )
        keys = cls(percent, tuple(weights))
        grams = keys._weighed(sample).select(explode(array_distinct("weights")))
        keys = replace(
            keys, phrases=_collect_most_frequent(grams, MAX_PHRASES, MIN_PHRASE_LINES)
        )
        return replace(
            keys,
            common=_collect_most_frequent(
                keys.under_keys(sample).select("key"),
                MAX_COMMON_KEYS,
                MIN_COMMON_KEY_COUNT,
            ),
        )

    def under_keys(self, lines: DataFrame) -> DataFrame:
        """Each line once for each place that gives a `key`, without its `symbols`. One too short to edit has none.

        Array functions only weigh the grams. Choosing and hashing them runs as generated code, which is faster.
        """
        size = F.size("weights").cast("long")
        last = (self._spoilable(size) + self._spare(size) - 1).cast("int")
        editable = (size + 1) * (100 - self.percent) >= 100
        # If this could be null, the optimizer would filter on it first, and weigh all words anew for each gram.
        heaviest = coalesce(when(editable, get(sort_array("weights"), last)), lit(-1))
        others = [name for name in lines.columns if name != "symbols"]
        weighed = self._weighed(lines).withColumn("heaviest", heaviest)
        grams = weighed.select(
            *others,
            "padded",
            "heaviest",
            posexplode_outer("weights").alias("start", "weight"),
        )
        words = [get("padded", col("start") + step) for step in range(self._width)]
        key = xxhash64(*words).bitwiseAND(-1 << (64 - HASH_BITS))
        keyed = grams.filter(col("weight") <= col("heaviest")).select(
            *others, key.alias("key")
        )
        if not self.common:
            return keyed
        unused = 64 - HASH_BITS
        slot = shiftright("key", unused).bitwiseAND(BITMAP_SLOTS - 1).cast("int")
        is_common = _matches_bitmap(slot, (key >> unused for key in self.common))
        return keyed.withColumn(
            "key",
            when(is_common, col("key").bitwiseOR(COMMON_FLAG)).otherwise(col("key")),
        )

    def least_shared(self, size: Column) -> Column:
        """At how many places a line of `size` words has a key of any one line that is similar to it."""
        return self._spare(ceil(size.cast("long") * self.percent / 100))

    @property
    def _width(self) -> int:
        """The words of a gram: so few that the allowed edits cannot spoil all grams of a line."""
        return min(NGRAM_SIZE, 99 // max(100 - self.percent, 1))

    def _spoilable(self, size: Column) -> Column:
        return floor(size * (100 - self.percent) * self._width / 100)

    def _spare(self, size: Column) -> Column:
        return F.least(
            EXTRA_KEYS + floor(size / WORDS_PER_EXTRA_KEY), size - self._spoilable(size)
        )

    def _weighed(self, lines: DataFrame) -> DataFrame:
        """Add the symbols `padded` at their ends, and the `weights` of the grams.

        Array functions are interpreted step by step for every word, so these have few steps and no casts.
        """
        table = _int_array_literal(
            min(weight, MAX_WORD_WEIGHT) for weight in self.weights
        )

        def word_weight(symbol: Column) -> Column:
            weight = get(table, symbol.bitwiseAND(WEIGHT_SLOTS - 1))
            return shiftleft(weight, SYMBOL_BITS).bitwiseOR(symbol)

        def added(sums: Column, further: Column) -> Column:
            return zip_with(sums, further, lambda one, other: one + other)

        def marked(weight: Column) -> Column:
            is_phrase = _matches_bitmap(weight, self.phrases)
            # An array that cannot hold nulls is sorted without boxing.
            return coalesce(
                call_function("if", is_phrase, weight.bitwiseOR(PHRASE_FLAG), weight),
                lit(0),
            )

        end = array(lit(0))
        by_place = (
            F.slice("word_weights", place + 1, F.size("symbols"))
            for place in range(self._width)
        )
        return (
            lines.withColumn(
                "padded", concat(*[end] * ((self._width - 1) // 2), "symbols", end)
            )
            .withColumn("word_weights", transform("padded", word_weight))
            .withColumn("weights", transform(reduce(added, by_place), marked))
        )


def build_sketches(lines: DataFrame) -> DataFrame:
    """Replace `symbols` by `outline`: their number, and masks in which each sets one bit. The rest must be a key."""
    others = [name for name in lines.columns if name != "symbols"]
    symbol = col("symbol")
    bit = call_function("shiftleft", lit(1).cast("long"), symbol % 64)
    mask = shiftright(symbol, 6) % len(MASK_COLUMNS)
    masks = [
        bit_or(when(mask == number, bit).otherwise(0)).alias(name)
        for number, name in enumerate(MASK_COLUMNS)
    ]
    outline = struct(count("*").alias("shortest"), count("*").alias("longest"), *masks)
    return (
        lines.select(*others, explode("symbols").alias("symbol"))
        .groupBy(*others)
        .agg(outline.alias("outline"))
    )


def merge_sketches(outline: Column) -> Column:
    """Aggregate: one outline for several lines."""
    sizes = F.min(outline["shortest"]).alias("shortest"), F.max(
        outline["longest"]
    ).alias("longest")
    return struct(*sizes, *[bit_or(outline[name]).alias(name) for name in MASK_COLUMNS])


def may_be_similar(line: Column, others: Column, percent: int) -> Column:
    """False only if a line's outline proves that it is similar to none of the lines that have the outline `others`.

    Each bit that only the line sets is a word of it which cannot stand.
    """
    lost = sum(
        bit_count(line[name].bitwiseAND(bitwise_not(others[name])))
        for name in MASK_COLUMNS
    )
    standing = F.least(line["longest"] - lost, others["longest"])
    return standing * 100 >= greatest(line["shortest"], others["shortest"]) * percent


def _collect_most_frequent(
    values: DataFrame, limit: int, least: int
) -> tuple[int, ...]:
    counted = (
        values.toDF("value").groupBy("value").count().filter(col("count") >= least)
    )
    return tuple(
        row.value
        for row in counted.orderBy(desc("count"), "value").limit(limit).collect()
    )


def _matches_bitmap(value: Column, marked: Iterable[int]) -> Column:
    """Whether a 32-bit `value` has the same slot in a bit table as one of the `marked`."""
    marks = [0] * (BITMAP_SLOTS // 32)
    for each in marked:
        marks[each % BITMAP_SLOTS // 32] |= 2**31 >> each % 32
    bits = get(
        _int_array_literal(marks), shiftright(value.bitwiseAND(BITMAP_SLOTS - 1), 5)
    )
    # A shift heeds only the value's last five bits, and so moves its bit into the sign.
    return call_function("shiftleft", bits, value) < 0


def _int_array_literal(values: Iterable[int]) -> Column:
    """A constant array of 32-bit patterns. It is handed over as text, as each literal would cost a call to the JVM."""
    signed = (value - 2**32 if value >= 2**31 else value for value in values)
    return split(lit(",".join(map(str, signed))), ",").cast("array<int>")
