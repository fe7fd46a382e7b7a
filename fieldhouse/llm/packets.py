"""Shuffle integers between tasks in packets: one row per sender and destination.

One Spark row per integer would cost several times the bytes and the time. A packet stores each
column as a single binary value of varints, seven bits per byte, so frequent word ids take one byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa

from fieldhouse.llm.texts import run_start_mask

# Arrow tables and record batches are interchangeable here.
Packets = pa.Table | pa.RecordBatch
Columns = Mapping[str, np.ndarray]


def packet_ddl(column_names: Iterable[str]) -> str:
    """Return the DDL schema of packets with these columns; `size` is a packet's entry count."""
    return ", ".join(
        [
            "destination long, sender long, size long",
            *(f"{n} binary" for n in column_names),
        ]
    )


def pack(destinations: np.ndarray, sender: int, columns: Columns) -> pa.RecordBatch:
    """Serialize entries into packets. The entries must be sorted by `destinations`."""
    starts = np.flatnonzero(run_start_mask(destinations))
    sizes = np.diff(starts, append=len(destinations))
    return _build_packets(
        destinations[starts], np.full(len(starts), sender), sizes, columns
    )


def build_replies(received: Packets, columns: Columns) -> pa.RecordBatch:
    """Build packets that return one value per received entry to its sender, in the same order."""
    headers = (received[name].to_numpy() for name in ("sender", "destination", "size"))
    return _build_packets(*headers, columns)


def unpack(received: Packets, name: str, hashes: bool = False) -> np.ndarray:
    """Decode one column of the received packets into a single concatenated array."""
    data = b"".join(received[name].to_numpy(zero_copy_only=False))
    return np.frombuffer(data, "<i8") if hashes else decode_varints(data)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers in [0, 2^56) as varints; return the bytes and each value's byte length."""
    width = max(-(-int(values.max(initial=0)).bit_length() // 7), 1)
    values = values.astype(f"<u{1 << (width - 1).bit_length()}")
    encoded = values & 127
    byte_mask = np.ones_like(values)
    for byte in range(1, width):
        high_bits = values >> 7 * byte
        has_more = (high_bits > 0).astype(values.dtype) << 8 * byte
        encoded |= (high_bits & 127) << 8 * byte | has_more >> 1
        byte_mask |= has_more
    return encoded.view(np.uint8).compress(byte_mask.view(bool)), np.bitwise_count(
        byte_mask
    )


def decode_varints(data: bytes) -> np.ndarray:
    """Decode the bytes produced by `encode_varints`."""
    sizes = np.diff(np.flatnonzero(np.frombuffer(data, np.uint8) < 128), prepend=-1)
    width = int(sizes.max(initial=1))
    dtype = np.dtype(f"<u{1 << (width - 1).bit_length()}")
    windows = np.ndarray(len(data), dtype, data + bytes(dtype.itemsize), strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(width + 1)], dtype)
    encoded = windows[np.cumsum(sizes) - sizes] & masks[sizes]
    values = encoded & 127
    for byte in range(1, width):
        values |= encoded >> byte & 127 << 7 * byte
    return values.astype(np.int64)


def argsort_by_destination(
    destinations: np.ndarray, keys: Sequence[np.ndarray]
) -> np.ndarray:
    """Return indices sorted by destination, then by as many low bits of each key as fit in 63 bits.

    This makes nearly all equal keys adjacent and is much faster than a full sort.
    """
    index_bits = len(destinations).bit_length()
    free_bits = 63 - index_bits - int(destinations.max(initial=0)).bit_length()
    packed = destinations.astype(np.int64)
    for key_number, column in enumerate(keys, start=1):
        width = free_bits if key_number == len(keys) else (free_bits + 1) // 2
        packed = packed << width | column & (1 << width) - 1
        free_bits = free_bits - width
    return (
        np.sort(packed << index_bits | np.arange(len(packed))) & (1 << index_bits) - 1
    )


class ShuffleCombiner:
    """Map-side combiner that sums entries with equal keys before the shuffle."""

    def __init__(self, destinations: np.ndarray, keys: Columns) -> None:
        self._order = argsort_by_destination(destinations, list(keys.values()))
        self._firsts = run_start_mask(destinations[self._order])
        for column in keys.values():
            self._firsts |= run_start_mask(column[self._order])
        self._destinations = destinations
        self._keys = keys

    def packets(self, sender: int, values: Columns) -> pa.RecordBatch:
        """Build packets containing the keys and the sum of `values` for each key."""
        starts = np.flatnonzero(self._firsts)
        first_rows = self._order[starts]
        keys = {name: column[first_rows] for name, column in self._keys.items()}
        sums = {
            name: sum_runs(column[self._order], starts)
            for name, column in values.items()
        }
        return pack(self._destinations[first_rows], sender, keys | sums)

    def answers(self, replies: pa.Table, name: str) -> np.ndarray:
        """Return the reply value for each original entry's key, given the replies to all `packets`."""
        values = np.empty(len(self._order), np.int64)
        values[self._order] = unpack(replies.sort_by("sender"), name)[
            np.cumsum(self._firsts) - 1
        ]
        return values


def sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the values from each start index up to the next."""
    prefix_sums = np.cumulative_sum(values, dtype=np.int64, include_initial=True)
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _build_packets(
    destinations: np.ndarray, senders: np.ndarray, sizes: np.ndarray, columns: Columns
) -> pa.RecordBatch:
    """Serialize columns as varints, except uint64 columns: those are hashes and would not shrink."""
    arrays = {"destination": destinations, "sender": senders, "size": sizes}
    for name, values in columns.items():
        if values.dtype == np.uint64:
            data, lengths = values, 8 * sizes
        else:
            data, widths = encode_varints(values)
            lengths = sum_runs(widths, np.cumsum(sizes) - sizes)
        offsets = np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        arrays[name] = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
    return pa.record_batch(arrays)
