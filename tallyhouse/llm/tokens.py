"""Encode texts as token ids using a `tokenizers` file, caching the result for each distinct word."""

import json
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.words import from_utf8_buffer, to_utf8_buffer

ID_BYTES = 4
WORD_CACHE_SIZE = 150_000
WORDS_PER_CALL = 256
# UTF-8 lead bytes of whitespace and control characters.
WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class TokenEncoder:
    """A caching encoder that returns the same ids as `Tokenizer.encode`, without adding special tokens.

    A byte-level tokenizer never merges across the space before a word, so texts can be split there. The first
    `WORD_CACHE_SIZE` distinct words are cached and only cache misses are encoded, which is several times faster.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, serialised in the `pack_ids` format."""
        if self._token_bytes is None:
            return [pack_ids(self._ids(text)) for text in texts.to_pylist()]
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = _word_start_mask(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        n_cached = len(self._known_words)

        dict_encoded = pa.concat_arrays(
            [self._known_words, from_utf8_buffer(data, word_offsets)]
        ).dictionary_encode()
        ids_by_code = pa.concat_arrays(
            [self._known_ids, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:WORD_CACHE_SIZE],
            ids_by_code[:WORD_CACHE_SIZE],
        )
        ids, id_offsets = to_utf8_buffer(
            ids_by_code.take(dict_encoded.indices[n_cached:])
        )
        return from_utf8_buffer(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids by word using each token's byte length."""
        data, offsets = to_utf8_buffer(words)
        is_chunk_start = ~_word_start_mask(data, offsets)[offsets]
        is_chunk_start[::WORDS_PER_CALL] = True
        chunks = (
            from_utf8_buffer(data, offsets[is_chunk_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = pack_ids(chain.from_iterable(map(self._ids, chunks)))
        token_ends = np.cumsum(self._token_bytes[np.frombuffer(ids, "<u4")])
        return from_utf8_buffer(
            ids, ID_BYTES * np.searchsorted(token_ends, offsets, side="right")
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def pack_ids(ids: Iterable[int]) -> bytes:
    """Serialise token ids as little-endian unsigned 32-bit integers."""
    return np.fromiter(ids, "<u4").tobytes()


def _word_start_mask(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces followed by a visible character in the same text."""
    byte_values = np.frombuffer(data, np.uint8)
    is_word_start = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_word_start[space_offsets] = ~WHITESPACE_LEAD_BYTE_MASK[
        byte_values[space_offsets + 1]
    ]
    is_word_start[offsets - 1] = False
    return is_word_start


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if this tokenizer cannot safely encode word by word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    incompatibilities = [
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"],
        model["type"] != "BPE"
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix"),
        config.get("normalizer"),
        any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        ),
    ]
    if any(incompatibilities) or not set(ByteLevel.alphabet()) <= model["vocab"].keys():
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)
