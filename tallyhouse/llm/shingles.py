"""Convert texts to sets of hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.words import WHITESPACE, split_words

# The odd 64-bit golden ratio constant used in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's word n-grams.

    A text with fewer than `ngram_size` words forms a single shingle. A text with no words has none.
    """
    words, offsets = split_words(texts, WHITESPACE)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]
    shingle_hashes = _ngram_hashes(word_hashes, ngram_size)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start < ngram_size:
            yield _ngram_hashes(word_hashes[start:end], max(1, end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - ngram_size + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles present in both sets."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    state = np.zeros(max(0, len(word_hashes) - ngram_size + 1), np.uint64)
    for offset in range(ngram_size):
        state += word_hashes[offset : offset + len(state)]
        state *= HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state
