"""Bounded, deterministic document sampling for fitting small models."""

from collections.abc import Sized
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    lit,
    octet_length,
    pmod,
    row_number,
    try_element_at,
    xxhash64,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.llm.workers import valid_utf8_text

SAMPLE_HASH_RANGE = 2**40


@dataclass(frozen=True)
class SampleLimits:
    """Sample size limits. The row and byte budgets are split equally among the `classes` largest classes."""

    rows: int = 8_000
    text_bytes: int = 24 * 2**20
    classes: int = 256


def downsample(
    df: DataFrame, limits: SampleLimits
) -> tuple[DataFrame, dict[object, int]]:
    """Return a hash-based stratified sample of at most `limits.rows` rows, and the class counts before sampling.

    Rows with a null `doc_id` or `label` are ignored.
    """
    labelled = df.filter(all_not_null("doc_id", "label"))
    class_counts = (
        labelled.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(limits.classes)
        .collect()
    )
    if not class_counts:
        return labelled.limit(0), {}
    rows_per_class = max(1, limits.rows // len(class_counts))
    thresholds = create_map(
        *[
            lit(item)
            for label, count in class_counts
            for item in (label, SAMPLE_HASH_RANGE * rows_per_class / count)
        ]
    )
    sampled = labelled.filter(_sample_hash() < try_element_at(thresholds, col("label")))
    return sampled.withColumn("place", row_number().over(_sample_window())).filter(
        col("place") <= rows_per_class
    ), dict(class_counts)


def limit_by_bytes(
    sample: DataFrame, classes: Sized, limits: SampleLimits
) -> DataFrame:
    """Limit a sample to `limits.text_bytes` of text and add `used`, the running byte total within each class.

    Texts are never truncated. Any text larger than a quarter of its class's byte budget is skipped.
    """
    bytes_per_class = limits.text_bytes // max(1, len(classes))
    texts = sample.withColumn("text", coalesce(valid_utf8_text(), lit(""))).filter(
        octet_length("text") <= bytes_per_class // 4
    )
    return texts.withColumn(
        "used", F.sum(octet_length("text")).over(_sample_window())
    ).filter(col("used") <= bytes_per_class)


def collect_texts(
    sample: DataFrame, classes: Sized, limits: SampleLimits
) -> dict[object, list[bytes]]:
    """Apply `limit_by_bytes` and collect the distinct texts for each label as UTF-8 bytes."""
    texts_by_label = {}
    rows = (
        limit_by_bytes(sample, classes, limits)
        .select("label", "used", col("text").cast("binary"))
        .collect()
    )
    for label, _, text in sorted(rows):
        texts_by_label.setdefault(label, {})[bytes(text)] = None
    return {label: list(unique_texts) for label, unique_texts in texts_by_label.items()}


def _sample_hash() -> Column:
    return pmod(xxhash64("doc_id"), lit(SAMPLE_HASH_RANGE))


def _sample_window() -> WindowSpec:
    return Window.partitionBy("label").orderBy(_sample_hash(), "doc_id")
