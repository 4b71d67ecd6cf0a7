"""Vectorized word tokenization on UTF-8 buffers."""

import string

import numpy as np
import pyarrow as pa

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, with A-Z lowercased, and each text's offsets into that array.

    A word is a run of bytes not in `separators`, which must be ASCII and include the space. The words of text i
    are words[offsets[i]:offsets[i + 1]].
    """
    data, text_offsets = to_utf8_buffer(texts)
    uppercase = string.ascii_uppercase.encode()
    lowercase = string.ascii_lowercase.encode()
    normalised = data.translate(
        bytes.maketrans(uppercase + separators, lowercase + b" " * len(separators))
    )

    in_word = np.zeros(len(normalised) + 2, bool)
    in_word[1:-1] = np.frombuffer(normalised, np.uint8) != ord(" ")
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)

    word_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return from_utf8_buffer(
        normalised.translate(None, b" "), word_offsets
    ), np.searchsorted(starts, text_offsets)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def from_utf8_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of `to_utf8_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
