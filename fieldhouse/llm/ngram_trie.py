"""A compressed trie mapping n-grams to quantized values (Pibiri and Venturini, SIGIR 2017).

Level k stores the n-grams of k symbols, with siblings contiguous. It consists of two monotone
Elias-Fano sequences: the start offset of each parent's children, and the child symbols, each offset
by the last entry before its parent's range. A child lookup is then a successor search for its
symbol relative to that entry. Assigning small ids to frequent words keeps the gaps small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from fieldhouse.llm.elias_fano import (
    EliasFano,
    BitPackedArray,
    concat_with_header,
    unbundle,
)
from fieldhouse.llm.texts import run_start_mask
from fieldhouse.sources.transfer import locate

QUANTIZATION_STEP = 1 / 256


def encode_level(
    parent_count: int, parents: np.ndarray, symbols: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Encode one trie level from nodes sorted by parent index and then by symbol.

    The first level has a single parent. Values are rounded to multiples of `QUANTIZATION_STEP`.
    """
    gaps = np.where(run_start_mask(parents), symbols, np.diff(symbols, prepend=0))
    return concat_with_header(
        [
            EliasFano.encode(np.searchsorted(parents, np.arange(parent_count + 1))),
            EliasFano.encode(
                np.cumulative_sum(gaps, dtype=np.int64, include_initial=True)
            ),
            BitPackedArray.encode(np.rint(values / QUANTIZATION_STEP).astype(np.int64)),
        ]
    )


def map_file(uri: str) -> np.ndarray:
    """Load a file as 64-bit words, memory-mapping local files and downloading remote ones."""
    filesystem, path = locate(uri)
    open_file = (
        pa.memory_map if filesystem.type_name == "local" else filesystem.open_input_file
    )
    with open_file(path) as file:
        return np.frombuffer(file.read_buffer(), np.uint64)


class NgramTrie:
    """A view over levels produced by `encode_level`, decoded lazily at query time."""

    def __init__(self, levels: Sequence[np.ndarray]) -> None:
        self._levels = [
            (EliasFano(pointers), EliasFano(symbols), BitPackedArray(values))
            for pointers, symbols, values in map(unbundle, levels)
        ]

    def deepest_values(self, paths: Sequence[np.ndarray]) -> np.ndarray:
        """Return the quantized value of each path's longest matching prefix.

        `paths` holds one array of symbols per level. A path whose first symbol is unknown returns
        0. Adjacent paths with a common prefix share lookups, so sorted input is fastest.
        """
        result = np.zeros(len(paths[0]), np.int64)
        active = np.arange(len(result))
        nodes = np.zeros(len(result), np.int64)
        for (pointers, symbols, values), targets in zip(
            self._levels, paths, strict=True
        ):
            targets = targets[active]
            is_new_lookup = run_start_mask(nodes, targets)
            parents = nodes[is_new_lookup]
            is_new_parent = run_start_mask(parents)
            contexts = parents[is_new_parent]
            context_indices = np.cumsum(is_new_parent) - 1
            # The symbols start with an extra zero, so node i is at i + 1, after its range's base.
            starts = pointers[contexts]
            ends = pointers[contexts + 1]
            search_keys = symbols[starts][context_indices] + targets[is_new_lookup]
            search_bounds = starts[context_indices] + 1, ends[context_indices] + 1
            positions, is_found = symbols.successors(search_keys, *search_bounds)
            lookup_indices = np.cumsum(is_new_lookup) - 1
            has_child = is_found[lookup_indices]
            active = active[has_child]
            nodes = positions[lookup_indices[has_child]] - 1
            result[active] = values[nodes]
        return result
