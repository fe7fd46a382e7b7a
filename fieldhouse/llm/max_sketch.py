"""Upper-bound sketches of sparse vectors (Bruch, Nardini, Ingber and Liberty, TOIS 2023).

Each term of a document is hashed to `NUM_PROBES` cells, and each cell stores the maximum impact
hashed to it, quantized upward to one byte. The minimum over a term's cells is therefore an upper
bound on its impact. A sketch's width is a power of two that scales with its number of terms, so
bounds are as tight for long documents as for short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from fieldhouse.llm.texts import as_bytes

NUM_PROBES = 2
# Empty cells take almost no space in Parquet. Halving this causes six times as much rescoring.
CELLS_PER_TERM = 8
MAX_IMPACT = 1_000_000
# Quantization step: the impact represented by one unit of a cell's value.
IMPACT_UNIT = -(-MAX_IMPACT // 255)


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return 32-bit hashes with one row per probe and one column per term."""
    hashes = np.fromiter(map(xxh64_intdigest, as_bytes(terms)), "<u8", len(terms))
    return hashes.view("<u4").reshape(-1, NUM_PROBES).T.astype(np.int64)


def build_sketches(
    hashes: np.ndarray, impacts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Build one sketch per document from flattened terms, with `sizes` terms per document."""
    widths = 1 << np.ceil(np.log2(CELLS_PER_TERM * np.maximum(sizes, 1))).astype(
        np.int64
    )
    starts = np.repeat(np.cumsum(widths) - widths, sizes)
    masks = np.repeat(widths - 1, sizes)
    quantized = (-(-impacts // IMPACT_UNIT)).astype(np.uint8)
    cells = np.zeros(widths.sum(), np.uint8)
    for probe in hashes:
        np.maximum.at(cells, starts + (probe & masks), quantized)
    return to_binary_array(cells, widths)


def estimate_upper_bounds(sketches: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return an upper bound on each term's impact in each sketch, in units of `IMPACT_UNIT`."""
    widths = pc.binary_length(sketches).to_numpy()
    bounds = np.empty((hashes.shape[1], len(sketches)), np.uint8)
    for width in np.unique(widths):
        indices = np.flatnonzero(widths == width)
        cells = np.ascontiguousarray(
            from_binary_array(sketches.take(indices), "u1").reshape(-1, width).T
        )
        bounds[:, indices] = cells[hashes & width - 1].min(axis=0)
    return bounds


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack `values` into an Arrow binary array whose i-th element holds `sizes[i]` of them."""
    offsets = np.cumulative_sum(
        sizes * values.itemsize, dtype=np.int32, include_initial=True
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def from_binary_array(values: pa.Array, dtype: str) -> np.ndarray:
    """Concatenate the binary values and decode them as a flat array of `dtype`."""
    return np.frombuffer(b"".join(as_bytes(values)), dtype)
