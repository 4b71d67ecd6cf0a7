"""SimHash fingerprints and their pigeonhole keys, as column expressions."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

FINGERPRINT_BITS = 63
# Seven counters of this width are packed into one integer, so nine sums count the votes for all 63 bits.
COUNTER_BITS = 9
COUNTER_LSB_MASK = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, COUNTER_BITS))


def fingerprints(df: DataFrame, features_col: str) -> DataFrame:
    """Replace `features_col`, a non-empty array, with `fingerprint`. The other columns must form a unique key.

    Each bit is a majority vote over the feature hashes, with ties resolved to 0. Votes are summed in an aggregation,
    which uses codegen and is several times faster than higher-order array functions. Only rows with enough features
    to overflow a counter fall back to array functions, and that result is aggregated as a single vote.
    """
    key_columns = [name for name in df.columns if name != features_col]
    may_overflow = size(features_col) >= 2**COUNTER_BITS
    hashed = df.withColumn(
        "hashes",
        when(may_overflow, transform(features_col, lambda feature: xxhash64(feature))),
    )
    features_to_explode = when(may_overflow, F.slice(features_col, 1, 1)).otherwise(
        col(features_col)
    )
    with_fallback = hashed.select(
        *key_columns,
        when(may_overflow, _bitwise_majority("hashes")).alias("decided"),
        features_to_explode.alias(features_col),
    )
    votes = with_fallback.withColumn(features_col, explode_outer(features_col)).select(
        *key_columns, coalesce("decided", xxhash64(features_col)).alias("vote")
    )

    # Bias each counter so that its top bit is set if and only if it reaches a strict majority.
    bias = (2 ** (COUNTER_BITS - 1) - 1 - shiftright(count("*"), 1)) * COUNTER_LSB_MASK
    counters = [
        F.sum(_lanes(col("vote"), shift)) + bias for shift in range(COUNTER_BITS)
    ]
    bits = [
        shiftleft(_lanes(total, COUNTER_BITS - 1), shift)
        for shift, total in enumerate(counters)
    ]
    return votes.groupBy(*key_columns).agg(sum(bits).alias("fingerprint"))


class PigeonholeKeys:
    """Blocking keys such that two fingerprints within Hamming distance `sure_bits` share at least one key.

    The differing bits affect at most `sure_bits` blocks, so there is one key per combination of `blocks - sure_bits`
    blocks. By the same pigeonhole argument, each key includes most of the blocks in one half of the fingerprint.
    That subset is its route, a coarser key. Fingerprints that share a key also share its route, and there are far
    fewer routes than keys: 6 routes for 20 keys with 6 blocks, and 8 routes for 56 keys with 8 blocks.
    """

    def __init__(self, blocks: int, sure_bits: int):
        if not 0 <= sure_bits < blocks <= FINGERPRINT_BITS:
            raise ValueError(
                f"blocks must exceed sure_bits and be at most {FINGERPRINT_BITS}"
            )
        block_masks = [
            sum(1 << bit for bit in range(block, FINGERPRINT_BITS, blocks))
            for block in range(blocks)
        ]
        halves = (block_masks[::2], sure_bits // 2), (
            block_masks[1::2],
            (sure_bits - 1) // 2,
        )
        self.masks_by_route = {
            sum(subset): []
            for half, max_mismatches in halves
            for subset in combinations(half, len(half) - max_mismatches)
        }
        for key in map(sum, combinations(block_masks, blocks - sure_bits)):
            min(
                (
                    keys
                    for route, keys in self.masks_by_route.items()
                    if key & route == route
                ),
                key=len,
            ).append(key)

    def on_routes(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per route, identified by `route_no`."""
        return df.withColumn(
            "route_no", explode(lit(list(range(len(self.masks_by_route)))))
        )

    def route(self) -> Column:
        """Return the hash of the `fingerprint` bits selected by route `route_no`."""
        mask = get(lit(list(self.masks_by_route)), col("route_no"))
        return xxhash64(col("fingerprint").bitwiseAND(mask), "route_no")

    def under_keys(self, routed: DataFrame) -> DataFrame:
        """Explode each row from `on_routes` into one row per blocking `key` of its route."""
        masks = get(lit(list(self.masks_by_route.values())), col("route_no"))
        key = xxhash64(col("fingerprint").bitwiseAND(col("mask")), "mask")
        return (
            routed.withColumn("mask", explode(masks))
            .withColumn("key", key)
            .drop("mask", "route_no")
        )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def _lanes(bits: Column, shift: int) -> Column:
    return shiftright(bits, shift).bitwiseAND(COUNTER_LSB_MASK)


def _bitwise_majority(hashes_col: str) -> Column:
    def append_bit(acc: Column, bit_index: Column) -> Column:
        ones_count = size(
            F.filter(hashes_col, lambda value: getbit(value, bit_index) == 1)
        )
        return acc * 2 + (ones_count > shiftright(size(hashes_col), 1)).cast("long")

    return aggregate(
        sequence(lit(FINGERPRINT_BITS - 1), lit(0)), lit(0).cast("long"), append_bit
    )
