"""Compressed integer sequences with vectorized, in-place random access.

Each structure is a single flat array of 64-bit words, so it can be backed by a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_ONE = np.uint64(1)
# Entry 8 * b + k is the position of the k-th set bit in byte b.
_SELECT_IN_BYTE = np.array(
    [
        ([bit for bit in range(8) if byte >> bit & 1] + [0] * 8)[:8]
        for byte in range(256)
    ],
    np.uint8,
).ravel()


def concat_with_header(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate 64-bit arrays, prefixed by a header with the array count and lengths."""
    header = np.array([len(arrays), *map(len, arrays)], np.uint64)
    return np.concatenate([header, *(array.view(np.uint64) for array in arrays)])


def unbundle(words: np.ndarray) -> list[np.ndarray]:
    """Return views of the arrays packed by `concat_with_header`."""
    header_size = int(words[0]) + 1
    return np.split(
        words[header_size:], np.cumsum(words[1 : header_size - 1], dtype=np.int64)
    )


class BitPackedArray:
    """Fixed-width bit-packed integers, stored as offsets from the minimum (frame of reference)."""

    def __init__(self, words: np.ndarray) -> None:
        self._width, self._smallest = words[:2].view(np.int64).tolist()
        self._words = words[2:]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode signed integers into 64-bit words. Their range must be less than 2^63."""
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype(np.uint64)
        width = int(offsets.max(initial=0)).bit_length()
        word_idx, shift = _word_and_shift(np.arange(len(values)) * width)
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(words, word_idx, offsets << shift)
        np.add.at(words, word_idx + 1, offsets >> _ONE >> 63 - shift)
        return np.concatenate([np.array([width, min_value]).view(np.uint64), words])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        word_idx, shift = _word_and_shift(positions * self._width)
        bits = (
            self._words[word_idx] >> shift
            | self._words[word_idx + 1] << _ONE << 63 - shift
        )
        return (bits.view(np.int64) & (1 << self._width) - 1) + self._smallest


class EliasFano:
    """A non-decreasing sequence of n integers up to u, using about 3 + log2(u / n) bits each.

    The low bits of each value are stored verbatim. The high bits identify its bucket and are
    unary-coded in a bit vector, with a zero at the start of each bucket and a one per value in it.
    """

    def __init__(self, words: np.ndarray) -> None:
        header, lows, self._highs, directory = unbundle(words)
        self._low_width, self._buckets = header.tolist()
        self._lows = BitPackedArray(lows)
        self._ones_before, self._zeros_before = np.split(directory.view(np.uint32), 2)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, sorted array of non-negative integers into 64-bit words."""
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        # An empty sentinel bucket at the end handles queries above the maximum value.
        num_buckets = (int(values[-1]) >> low_width) + 2
        bits = np.zeros((len(values) + num_buckets) // 64 * 64 + 64, bool)
        bits[(values >> low_width) + np.arange(1, len(values) + 1)] = True
        highs = np.packbits(bits, bitorder="little").view(np.uint64)
        popcounts = np.bitwise_count(highs).astype(np.int64)
        directory = [
            np.cumsum(counts) - counts for counts in (popcounts, 64 - popcounts)
        ]
        lows = BitPackedArray.encode(values & (1 << low_width) - 1)
        header = np.array([low_width, num_buckets])
        return concat_with_header(
            [
                header,
                lows,
                highs,
                np.concatenate(directory).astype(np.uint32).view("u8"),
            ]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        buckets = self._select(positions, ones=True) - positions - 1
        return buckets << self._low_width | self._lows[positions]

    def successors(
        self, values: np.ndarray, begins: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value in its range, and whether it is equal.

        If there is no such element, the index is the end of the range.
        """
        buckets = np.minimum(values >> self._low_width, self._buckets - 1)
        lows = values & (1 << self._low_width) - 1
        lower_bounds, bucket_ends = (
            np.clip(self._select(bucket, ones=False) - bucket, begins, ends)
            for bucket in (buckets, buckets + 1)
        )
        is_match = np.zeros(len(values), bool)
        active = np.flatnonzero(lower_bounds < bucket_ends)
        left = lower_bounds[active]
        right = bucket_ends[active]
        targets = lows[active]
        while len(active):
            mid = (left + right) >> 1
            mid_values = self._lows[mid]
            is_match[active[mid_values == targets]] = True
            is_below = mid_values < targets
            left = np.where(is_below, mid + 1, left)
            right = np.where(is_below, right, mid)
            lower_bounds[active] = left
            pending = np.flatnonzero(left < right)
            active = active[pending]
            left = left[pending]
            right = right[pending]
            targets = targets[pending]
        return lower_bounds, is_match

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit vector positions of the ones (or zeros) with the given zero-based ranks."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(prefix_counts, ranks.astype(np.uint32), "right") - 1
        bits = self._highs[word_idx] if ones else ~self._highs[word_idx]
        remaining = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8):
            lower_popcount = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            in_upper_half = (remaining >= lower_popcount).view(np.uint8)
            remaining -= lower_popcount * in_upper_half
            offset += width * in_upper_half
            bits >>= width * in_upper_half
        return (
            64 * word_idx
            + offset
            + _SELECT_IN_BYTE[8 * (bits.view(np.int64) & 0xFF) + remaining]
        )


def _word_and_shift(bit_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)
