"""Retrieve every item whose BM25 score for a query meets its threshold, using block-max WAND.

All posting lists are split into blocks at the same item ids, and each block stores an upper bound
on its scores. A query considers only blocks containing its terms, and summing their upper bounds
prunes most of them without reading a posting. WAND then skips through the live blocks and scores
only its pivots (Ding and Suel, SIGIR 2011; Dimopoulos, Nepomnyachiy and Suel, WSDM 2013). The
search is vectorized across queries and blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fieldhouse.llm.texts import run_start_mask

K1, B = 1.2, 0.75

# With eight items per block, a one-byte bitmask records which of them contain a term.
_BLOCK_ITEMS = 8
_LOWEST_SET_BIT = np.array(
    [(bitmask & -bitmask).bit_length() - 1 for bitmask in range(256)]
)
# Upper bounds are quantized, rounding up, on a scale where this value is the item's threshold.
_MAX_QUANTIZED_SCORE = 255
_CURSOR_BATCH_SIZE = 1 << 19


class CollectionStats(NamedTuple):
    """Collection size (`items`), `mean_length` and per-term document frequency (`holders`)."""

    items: int
    mean_length: float
    holders: np.ndarray


def compute_term_scores(
    items: Sequence[np.ndarray], stats: CollectionStats | None = None
) -> list[np.ndarray]:
    """Compute each term's contribution to the BM25 score, for items given as arrays of term ids.

    A term's score is divided equally among its occurrences in the item. Pass `stats` when the items
    are a subset of a larger collection.
    """
    if stats is None:
        doc_freqs = np.bincount(np.concatenate([np.unique(item) for item in items]))
        stats = CollectionStats(
            len(items), np.mean([len(item) for item in items]), doc_freqs
        )
    idf = np.log(1 + (stats.items - stats.holders + 0.5) / (stats.holders + 0.5))
    scores = []
    for item in items:
        _, term_indices, term_freqs = np.unique(
            item, return_inverse=True, return_counts=True
        )
        length_norm = K1 * (1 - B + B * len(item) / stats.mean_length)
        scores.append(idf[item] * (K1 + 1) / (term_freqs[term_indices] + length_norm))
    return scores


class BlockMaxIndex:
    """An inverted index built from items, their `compute_term_scores` output and thresholds."""

    def __init__(
        self,
        items: Sequence[np.ndarray],
        scores: Sequence[np.ndarray],
        thresholds: Sequence[float],
    ) -> None:
        self._thresholds = np.array(thresholds) * (1 - 1e-9)
        item_ids = np.repeat(np.arange(len(items)), [len(item) for item in items])
        posting_keys = np.concatenate(items).astype(np.int64) * len(items) + item_ids
        postings, posting_indices = np.unique(posting_keys, return_inverse=True)
        self._impacts = np.bincount(posting_indices, np.concatenate(scores))

        # Store one entry per non-empty block of each term's posting list.
        terms, item_ids = np.divmod(postings, len(items))
        blocks, bit_positions = np.divmod(item_ids, _BLOCK_ITEMS)
        self._first_postings = starts = np.flatnonzero(run_start_mask(terms, blocks))
        self._first_entries = np.searchsorted(terms[starts], np.arange(terms[-1] + 2))
        self._blocks = blocks[starts]
        self._members = np.bitwise_or.reduceat(1 << bit_positions, starts)
        quantized = np.minimum(
            np.ceil(_MAX_QUANTIZED_SCORE * self._impacts / self._thresholds[item_ids]),
            _MAX_QUANTIZED_SCORE,
        )
        self._ceilings = np.maximum.reduceat(quantized, starts).astype(np.uint8)

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, item, score) whose score meets the item's threshold.

        The arguments are parallel arrays of distinct (query, term) pairs, sorted by query.
        """
        entry_starts, entry_ends = (
            self._first_entries.take(indices, mode="clip")
            for indices in (terms, terms + 1)
        )
        sizes = entry_ends - entry_starts
        query_starts = np.flatnonzero(run_start_mask(queries))
        batch_ids = (np.cumsum(sizes) - sizes)[query_starts] // _CURSOR_BATCH_SIZE
        for batch in np.split(
            np.arange(len(terms)), query_starts[run_start_mask(batch_ids)][1:]
        ):
            offsets = np.cumsum(sizes[batch]) - sizes[batch]
            entries = np.repeat(entry_starts[batch] - offsets, sizes[batch])
            entries += np.arange(len(entries))
            query_block_keys = (
                np.repeat(queries[batch], sizes[batch]) << 32 | self._blocks[entries]
            )
            order = np.argsort(query_block_keys, kind="stable")
            query_block_keys = query_block_keys[order]
            entries = entries[order]
            group_ids = np.cumsum(run_start_mask(query_block_keys)) - 1
            is_live = (
                np.bincount(group_ids, self._ceilings[entries]) >= _MAX_QUANTIZED_SCORE
            )[group_ids]
            yield from self._wand(query_block_keys[is_live], entries[is_live])

    def _wand(
        self, query_block_keys: np.ndarray, entries: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND on each (query, block) pair with one cursor per posting list.

        A cursor is a bitmask of the block's items that have not been processed yet.
        """
        cursors = self._members[entries]
        while len(cursors):
            is_group_start = run_start_mask(query_block_keys)
            group_ids = np.cumsum(is_group_start) - 1
            upper_bounds = self._ceilings[entries]
            queries, blocks = np.divmod(query_block_keys[is_group_start], 1 << 32)
            # The pivot is the first item at which the cumulative upper bound meets the threshold.
            bounds_by_position = np.bincount(
                group_ids * _BLOCK_ITEMS + _LOWEST_SET_BIT[cursors],
                upper_bounds,
                len(blocks) * _BLOCK_ITEMS,
            )
            meets_threshold = (
                bounds_by_position.reshape(-1, _BLOCK_ITEMS).cumsum(axis=1)
                >= _MAX_QUANTIZED_SCORE
            )
            pivots = np.where(
                meets_threshold[:, -1], meets_threshold.argmax(axis=1), _BLOCK_ITEMS
            )
            items = blocks * _BLOCK_ITEMS + pivots
            cursor_pivots = pivots[group_ids]

            contains_pivot = (cursors >> cursor_pivots & 1).astype(bool)
            is_candidate = (
                np.bincount(group_ids, upper_bounds * contains_pivot)
                >= _MAX_QUANTIZED_SCORE
            )
            to_score = np.flatnonzero(contains_pivot & is_candidate[group_ids])
            posting_offsets = np.bitwise_count(
                self._members[entries[to_score]] & (1 << cursor_pivots[to_score]) - 1
            )
            impacts = self._impacts[
                self._first_postings[entries[to_score]] + posting_offsets
            ]
            scores = np.bincount(group_ids[to_score], impacts, len(pivots))
            hits = np.flatnonzero(is_candidate)
            hits = hits[scores[hits] >= self._thresholds[items[hits]]]
            result_columns = (queries[hits], items[hits], scores[hits])
            yield from zip(*(column.tolist() for column in result_columns), strict=True)

            cursors = cursors >> cursor_pivots + 1 << cursor_pivots + 1
            remaining = np.flatnonzero(cursors)
            query_block_keys = query_block_keys[remaining]
            entries = entries[remaining]
            cursors = cursors[remaining]
