"""A hierarchical index for finding 64-bit codes within a small Hamming distance.

Codes that are adjacent in Gray order share most of their leading bits. Each node covers a
contiguous range of codes and stores the bits they have in common, excluding those already stored
by an ancestor. A search accumulates the Hamming distance as it descends and prunes a subtree once
the distance exceeds the threshold (Tang et al., EDBT 2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_FAN_OUT = 4
_QUERY_BATCH_SIZE = 256


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


@dataclass(frozen=True)
class _Level:
    """A tree level, one row per parent. Each node covers `span` codes and owns its `masks` bits."""

    span: int
    patterns: np.ndarray
    masks: np.ndarray


class GrayIndex:
    """An index of one or more unsigned codes. Results are positions in the sorted `codes`."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes[np.argsort(gray_rank(codes))]
        self._levels: list[_Level] = []
        patterns, masks = self.codes, np.full(len(codes), ~np.uint64(0))
        while not self._levels or len(patterns) > 1:
            patterns, masks = (
                np.pad(values, (0, -len(values) % _FAN_OUT), "edge").reshape(
                    -1, _FAN_OUT
                )
                for values in (patterns, masks)
            )
            shared_masks = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            node_masks = masks & ~shared_masks[:, None] if len(patterns) > 1 else masks
            self._levels.insert(
                0, _Level(_FAN_OUT ** len(self._levels), patterns, node_masks)
            )
            patterns, masks = patterns[:, 0], shared_masks

    def earlier_neighbours(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query position with all earlier positions with a code within `max_distance`."""
        nodes = np.zeros(len(queries), np.int64)
        distances = np.zeros(len(queries), np.uint8)
        for level in self._levels:
            differences = (
                level.patterns[nodes] ^ self.codes[queries, None]
            ) & level.masks[nodes]
            distances = distances[:, None] + np.bitwise_count(differences)
            children = nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
            candidates = (distances <= max_distance) & (
                children * level.span < queries[:, None]
            )
            candidates = np.flatnonzero(candidates)
            queries = queries[candidates // _FAN_OUT]
            nodes = children.ravel()[candidates]
            distances = distances.ravel()[candidates]
        return queries, nodes

    def leaders(self, max_distance: int) -> np.ndarray:
        """Label each position with the smallest position in its connected component.

        Two codes share an edge if their Hamming distance is at most `max_distance`.
        """
        roots = np.arange(len(self.codes))
        for start in range(0, len(roots), _QUERY_BATCH_SIZE):
            queries = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(roots)))
            roots = _union_components(
                roots, *self.earlier_neighbours(queries, max_distance)
            )
        return roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
