"""Wu-Manber search for multiple equal-length patterns in a sequence of integer symbols."""

import numpy as np

from tallyhouse.llm.workers import expand_ranges

BLOCK_SIZE = 3
LANE_SIZE = 256
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class WuManber:
    """Multi-pattern matcher using a shift table of hashed blocks, with patterns bucketed by suffix hash."""

    def __init__(self, patterns: np.ndarray):
        """Build the lookup tables from `patterns`, a 2D array with one row of symbols per pattern."""
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._block = min(BLOCK_SIZE, (self.length + 1) // 2)
        max_shift = self.length - self._block + 1
        self._table_bits = min(26, (16 * len(patterns) * max_shift).bit_length())

        symbols = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        self._shifts = np.full(2**self._table_bits, min(255, max_shift), np.uint8)
        for shift in reversed(range(min(255, max_shift))):
            self._shifts[self._cells(symbols, starts + self.length - shift)] = shift
        keys = self._keys(symbols, starts + self.length)
        self._by_key = np.argsort(keys)
        self._sorted_keys = keys[self._by_key]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        ends = self._possible_ends(text)
        keys = self._keys(text, ends)
        end_idx, slots = expand_ranges(
            *(
                np.searchsorted(self._sorted_keys, keys, side)
                for side in ("left", "right")
            )
        )
        starts = ends[end_idx] - self.length
        pattern_ids = self._by_key[slots]
        for offset in range(self.length):
            is_match = text[starts + offset] == self._patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return candidate end positions (zero shift). The text is split into lanes to vectorize the scan."""
        cursors = np.arange(self.length, len(text) + 1, LANE_SIZE)
        limits = np.minimum(cursors + LANE_SIZE, len(text) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._cells(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix bucket with the prefix hash, which reduces the candidates in large buckets."""
        suffix = self._cells(symbols, ends)
        prefix = self._hashes(symbols, ends - self.length + self._block)
        return suffix.astype(np.int64) << 32 | prefix

    def _cells(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._hashes(symbols, ends) >> (32 - self._table_bits)

    def _hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint32)
        for offset in range(1, self._block + 1):
            hashes = (
                hashes + symbols[ends - offset].astype(np.uint32)
            ) * HASH_MULTIPLIER
        return hashes
