"""Pack documents into training sequences without splitting any document that fits in one.

Best-fit decreasing processes the pieces from longest to shortest and assigns each to the open
sequence with the least remaining space that still fits it. A segment tree over the remaining space
finds that sequence in logarithmic time (Ding et al., ICML 2024).

Pieces of equal length are interchangeable, as are sequences with equal remaining space. The packing
is therefore computed on the length histogram, as runs whose number depends on the capacity rather
than the corpus size. Each piece's position is then derived from its rank.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, expr, monotonically_increasing_id

from fieldhouse.llm.texts import turn_to, unique_column_name
from fieldhouse.llm.tokens import TOKEN_ID_BYTES, with_token_ids
from fieldhouse.operators.sequence import with_global_row_number
from fieldhouse.session import distribute_package, materialize_to_files

MAX_SEQUENCE_TOKENS = 4096


class Run(NamedTuple):
    """A number of equal-length `pieces` assigned to consecutive sequences, `each` per sequence."""

    pieces: int
    first_sequence: int
    first_offset: int
    each: int


class OpenSequences:
    """The sequences of one packing, indexed by their remaining space.

    Leaf r of the segment tree holds r if some sequence has exactly r tokens free, and 0 otherwise.
    Every internal node holds the maximum of its two children.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._by_room: defaultdict[int, list[range]] = defaultdict(list)
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Reserve `length` tokens in the best-fit sequence; return its id and the offset."""
        [run] = self.place_many(length, 1)
        return run.first_sequence, run.first_offset

    def place_many(self, length: int, num_pieces: int) -> Iterator[Run]:
        """Place equal-length pieces in bulk. A sequence remains the best fit while they still fit."""
        if not 0 < length <= self._capacity:
            raise ValueError(f"A piece must have 1 to {self._capacity} tokens")
        while num_pieces:
            if self._tree[1] < length:
                free_space = self._capacity
                sequences = range(
                    self.count, self.count - num_pieces // -(free_space // length)
                )
                self.count = sequences.stop
            else:
                free_space = self._least_room_for(length)
                sequences = self._by_room[free_space].pop()
                if not self._by_room[free_space]:
                    self._set_leaf(free_space, 0)
            per_sequence = free_space // length
            num_placed = min(num_pieces, per_sequence * len(sequences))
            num_filled, remainder = divmod(num_placed, per_sequence)
            num_used = num_filled + (remainder > 0)
            self._reopen(sequences[:num_filled], free_space - per_sequence * length)
            self._reopen(
                sequences[num_filled:num_used], free_space - remainder * length
            )
            self._reopen(sequences[num_used:], free_space)
            num_pieces -= num_placed
            yield Run(
                num_placed, sequences.start, self._capacity - free_space, per_sequence
            )

    def _reopen(self, sequences: range, free_space: int) -> None:
        if sequences and free_space:
            if not self._by_room[free_space]:
                self._set_leaf(free_space, free_space)
            self._by_room[free_space].append(sequences)

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._first_leaf

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def tokenize_and_split(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`) and split only those longer than `capacity`.

    Returns one row per piece: `doc_id`, a zero-based `piece`, `start` (its token offset in the
    document), `length` and `ids`, as in `with_token_ids`. Every piece except a document's last is
    full. A null or empty text yields one piece containing only `end_id`. Duplicate rows and null
    ids are treated like any other row. Other columns are ignored.
    """
    piece_bytes = capacity * TOKEN_ID_BYTES
    split_expr = f"transform(sequence(1, length(ids), {piece_bytes}), cut -> substring(ids, cut, {piece_bytes}))"
    return (
        with_token_ids(documents_df.select("doc_id", "text"), tokenizer_path, end_id)
        .selectExpr("doc_id", f"posexplode({split_expr}) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) div {TOKEN_ID_BYTES} AS length",
            "ids",
        )
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    key_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add zero-based, gapless `sequence_id` and `offset` to rows with a `length` of 1 to `capacity`.

    The result matches a single best-fit decreasing pass over all pieces, at any scale. Ties in
    length are broken by `key_cols`; duplicate rows and null keys each get their own position. An
    out-of-range length raises an error. Existing `sequence_id` and `offset` columns are replaced,
    and other columns pass through. Only lengths and keys are sorted, and at most one count per
    length is collected to the driver.
    """
    distribute_package(pieces_df.sparkSession)
    row_col = unique_column_name(pieces_df, "row")
    rank_col = unique_column_name(pieces_df, "rank")
    pieces_df = pieces_df.drop("sequence_id", "offset").withColumn(
        row_col, monotonically_increasing_id()
    )
    pieces_df = materialize_to_files(pieces_df)
    length_or_zero = expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)")
    histogram = sorted(
        pieces_df.groupBy(length_or_zero).count().collect(), reverse=True
    )
    sequences = OpenSequences(capacity)
    runs = [
        run
        for length, count in histogram
        for run in sequences.place_many(length, count)
    ]
    sizes, first_sequences, first_offsets, per_sequence = (
        np.array(runs, np.int64).reshape(-1, 4).T
    )
    first_ranks = np.cumsum(sizes) - sizes + 1

    def assign_positions(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        turn_to("places")
        run = np.searchsorted(first_ranks, ranks, "right") - 1
        sequence_delta, slot = np.divmod(
            ranks.to_numpy() - first_ranks[run], per_sequence[run]
        )
        positions = (
            first_sequences[run] + sequence_delta,
            first_offsets[run] + slot * lengths.to_numpy(),
        )
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    ranked_df = with_global_row_number(
        pieces_df.select(row_col, "length", *key_cols),
        [desc("length"), *key_cols, row_col],
        rank_col,
    )
    position = arrow_udf(assign_positions, "sequence_id bigint, offset bigint")(
        rank_col, "length"
    )
    positions_df = ranked_df.select(row_col, position.alias("place")).select(
        row_col, "place.*"
    )
    return pieces_df.join(positions_df, row_col).drop(row_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one unpadded row per training sequence.

    The columns are `sequence_id`, `length`, the concatenated `ids`, and `spans`, which lists the
    `offset`, `doc_id` and `piece` of each piece in order. A sequence has at most as many pieces
    as tokens, so group sizes are bounded.
    """
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            expr(
                "sort_array(collect_list(struct(offset, doc_id, piece, ids))) AS parts"
            ),
        )
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "transform(parts, part -> struct(part.offset, part.doc_id, part.piece)) AS spans",
        )
    )
