"""Classify text quality by comparing compressed sizes under two zstandard dictionaries."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.columns import expand_struct
from tallyhouse.llm.sampling import SampleLimits, collect_texts, downsample
from tallyhouse.llm.workers import apply_text_udf

# A dictionary that is too large for its training data overfits to vocabulary instead of learning style.
SAMPLE_BYTES_PER_DICTIONARY_BYTE = 48
DICTIONARY_BYTES_RANGE = (2**10, 2**16)
# Compress texts in frames of this size. In a single frame, a long text's own history would outweigh the dictionary.
FRAME_BYTES = 512
COMPRESSION_LEVEL = 3
NUM_FOLDS = 3


@dataclass(frozen=True)
class Dictionaries:
    """A pair of compression dictionaries, one trained on good texts and one on bad texts."""

    good: bytes
    bad: bytes

    @classmethod
    def build(cls, texts: np.ndarray, is_good: np.ndarray) -> "Dictionaries":
        """Train both dictionaries with the same target size from encoded texts and their labels."""
        texts_by_class = texts[is_good].tolist(), texts[~is_good].tolist()
        target_size = (
            min(sum(map(len, samples)) for samples in texts_by_class)
            // SAMPLE_BYTES_PER_DICTIONARY_BYTE
        )
        return cls(
            *(
                _train_dictionary(
                    samples, int(np.clip(target_size, *DICTIONARY_BYTES_RANGE))
                )
                for samples in texts_by_class
            )
        )

    def measure(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's features: normalised size difference, log compressed size and log compression ratio.

        The difference is positive when the good dictionary compresses better. It is less informative when the
        compressed text is small, so the calibration also takes the size and ratio as inputs.
        """
        good_sizes = _compressed_sizes(self.good, texts)
        bad_sizes = _compressed_sizes(self.bad, texts)
        min_sizes = np.minimum(good_sizes, bad_sizes)
        raw_sizes = np.fromiter(map(len, texts), float, len(texts))
        return np.column_stack(
            [
                (bad_sizes - good_sizes) / np.maximum(good_sizes, bad_sizes),
                np.log(min_sizes),
                np.log(min_sizes / (raw_sizes + 1)),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and the calibration that maps their features to a probability."""

    dictionaries: Dictionaries
    calibration: Calibration

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's probability of being good and its normalised compressed size difference."""
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        features = self.dictionaries.measure(encoded)
        return [
            self.calibration.probability(features)
            * [bool(text.strip()) for text in encoded],
            features[:, 0],
        ]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit a model on documents whose `labels.quality` is 1 (good) or 0 (bad), sampled within `limits`.

    The calibration is fitted on out-of-fold features and weighted by the class priors before sampling. Labels that
    are null, have another value or match no document are ignored; conflicting labels are both used. With fewer than
    two classes, every text is scored with the smoothed class prior.
    """
    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels, class_counts = downsample(valid_labels, limits)
    texts_by_label = collect_texts(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        class_counts,
        limits,
    )
    bad_texts = texts_by_label.get(0, [])
    good_texts = texts_by_label.get(1, [])
    texts = np.array(bad_texts + good_texts, object)
    is_good = np.arange(len(texts)) >= len(bad_texts)

    features = np.zeros((len(texts), 3))
    fold_ids = np.arange(len(texts)) % NUM_FOLDS
    for held_out in (fold_ids == fold for fold in range(NUM_FOLDS)):
        features[held_out] = Dictionaries.build(
            texts[~held_out], is_good[~held_out]
        ).measure(texts[held_out])
    good_prior = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
    return QualityModel(
        Dictionaries.build(texts, is_good),
        Calibration.fit(features, is_good, good_prior),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1), `size_difference` and `predicted` (1 if `score >= threshold`, otherwise 0).

    The score depends only on the text, which is never truncated. Null, empty and blank texts score 0, and duplicate
    rows get identical scores. Other columns pass through unless they share a name with an output column. Empty
    input returns no rows.
    """
    scored = expand_struct(
        docs,
        apply_text_udf(
            docs.sparkSession, model.score, "score double, size_difference double"
        ),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw texts if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, texts, k=200, d=6, level=COMPRESSION_LEVEL, dict_id=1
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:]


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )

    def get_compressed_size(text: bytes) -> int:
        frames = (
            text[start : start + FRAME_BYTES]
            for start in range(0, max(1, len(text)), FRAME_BYTES)
        )
        return sum(map(len, map(compressor.compress, frames)))

    return np.fromiter(map(get_compressed_size, texts), float, len(texts))
