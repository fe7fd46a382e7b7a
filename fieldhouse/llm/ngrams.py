"""Extract, shard and exactly count the n-grams of texts encoded as token ids.

An n-gram is stored as token ids in reverse order: `s0` is its last token. The end token of one text
is also the context of the next text's first word, and masks all earlier tokens.

Counting takes three shuffles of packets. The first partitions the n-grams into shards. In the
second, each shard sends its partial counts for each context to that context's reducer, and in the
third the reducers return the totals. The n-grams that follow a context are therefore never
collected in one task, however frequent the context is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fieldhouse.llm import packets
from fieldhouse.llm.lexicon import END, UNKNOWN, Batches
from fieldhouse.llm.texts import run_start_mask
from fieldhouse.sources.transfer import create_file, locate

# N-grams sampled per shard to detect skew, and the sample count above which a suffix is hot.
_SAMPLES_PER_SHARD, _BUSY_SAMPLES = 256, 32
# A hot suffix is known to occur more often than this, so the full discount always applies to it.
MAX_DISCOUNT = _BUSY_SAMPLES
_HASH_MULTIPLIER = 0x5851F42D4C957F2D


def ngram_column_names(order: int) -> list[str]:
    """Return the column names of an n-gram, from its last token to its first."""
    return [f"s{lag}" for lag in range(order)]


def iter_block_ngrams(
    batches: Batches, order: int
) -> Iterator[tuple[dict, list[np.ndarray]]]:
    """Yield each encoded block with the n-gram ending at each of its tokens."""
    for batch in batches:
        for index in range(len(batch)):
            [block] = batch.slice(index, 1).to_pylist()
            token_ids = packets.decode_varints(block.pop("ids"))
            symbols = [np.roll(token_ids, lag) for lag in range(order)]
            for lag in range(2, order):
                symbols[lag][symbols[lag - 1] == END] = END
            yield block, symbols


@dataclass(frozen=True)
class ShardPartitioner:
    """Partition n-grams by their last token, salting the hot suffixes in `busy_endings`.

    N-grams with a hot suffix are distributed, by the preceding token, over the number of shards
    given in `spreads`. This only balances shard sizes and does not affect any count.
    """

    shards: int
    busy_endings: list[list[int]]
    spreads: list[int]

    @classmethod
    def sampled(
        cls, encoded_df: DataFrame, order: int, num_tokens: int, num_shards: int
    ) -> ShardPartitioner:
        """Build a partitioner by sampling for hot suffixes.

        A suffix is hot above roughly an eighth of a shard, so each shard accounts for at most about
        eight hot suffixes of each length.
        """
        fraction = min(_SAMPLES_PER_SHARD * num_shards / max(num_tokens, 1), 1)

        def sample_suffixes(batches: Batches) -> Batches:
            for block, symbols in iter_block_ngrams(batches, order - 1):
                rng = np.random.default_rng(block["block"])
                size = len(symbols[0])
                indices = rng.choice(size, rng.binomial(size, fraction), replace=False)
                suffixes = np.column_stack(
                    [column[indices] for column in symbols]
                ).tolist()
                yield pa.record_batch(
                    {"ending": pa.array(suffixes, pa.list_(pa.int64()))}
                )

        suffixes_expr = "explode(transform(ending, (id, index) -> slice(ending, 1, index + 1))) AS ending"
        samples_df = encoded_df.select("block", "ids").mapInArrow(
            sample_suffixes, "ending array<long>"
        )
        suffix_counts_df = (
            samples_df.selectExpr(suffixes_expr).groupBy("ending").count()
        )
        hot_suffixes = sorted(
            suffix_counts_df.where(f"count > {_BUSY_SAMPLES}").collect()
        )
        salt_buckets = [
            min(-(-count // _BUSY_SAMPLES), num_shards) for _, count in hot_suffixes
        ]
        return cls(num_shards, [suffix for suffix, _ in hot_suffixes], salt_buckets)

    def shards_of(self, symbols: Sequence[np.ndarray]) -> np.ndarray:
        """Return the shard id of each n-gram."""
        hot_index = pd.Index(self._busy_hashes)
        salt_buckets = np.array(self.spreads, np.int64)
        hashes = _combine_hashes(0, symbols[0])
        partition_keys = hashes >> 32
        rows = np.arange(len(hashes))
        for column in symbols[1:]:
            matches = hot_index.get_indexer(hashes)
            hot_rows = np.flatnonzero(matches >= 0)
            rows, hashes = rows[hot_rows], hashes[hot_rows]
            partition_keys[rows] = (hashes >> 32) + column[rows] % salt_buckets[
                matches[hot_rows]
            ]
            hashes = _combine_hashes(hashes, column[rows])
        return partition_keys % self.shards

    def first_shards(self, symbols: Sequence[np.ndarray]) -> np.ndarray:
        """Return the first shard of each n-gram that is a hot suffix, and -1 for the others."""
        hashes = reduce(_combine_hashes, symbols, 0)
        return np.where(
            pd.Index(hashes).isin(self._busy_hashes), (hashes >> 32) % self.shards, -1
        )

    def placeholders(self, order: int) -> pa.RecordBatch:
        """Build zero-count packets so every shard exists and each hot suffix is in all its shards."""
        repeats = [self.shards, *self.spreads]
        salts = np.concatenate(list(map(np.arange, repeats)))
        base_keys = np.repeat([0, *self._busy_hashes >> 32], repeats)
        suffixes = np.repeat(
            self._padded([[], *self.busy_endings], order), repeats, axis=1
        )
        keys = dict(zip(ngram_column_names(order), suffixes, strict=True))
        combiner = packets.ShuffleCombiner((base_keys + salts) % self.shards, keys)
        return combiner.packets(-1, {"count": np.zeros_like(salts)})

    @cached_property
    def _busy_hashes(self) -> np.ndarray:
        lengths = np.array([len(suffix) for suffix in self.busy_endings], np.int64)
        symbols = self._padded(self.busy_endings, lengths.max(initial=1))
        hashes = np.array(
            list(accumulate(symbols, _combine_hashes, initial=np.zeros_like(lengths)))
        )
        return hashes[lengths, np.arange(len(lengths))]

    @staticmethod
    def _padded(suffixes: list[list[int]], length: int) -> np.ndarray:
        rows = [suffix + [UNKNOWN] * (length - len(suffix)) for suffix in suffixes]
        return np.array(rows, np.int64).reshape(-1, length).T


class NgramLevel(NamedTuple):
    """One trie level: a shard's sorted n-grams of one length, with parents in the previous level."""

    symbols: list[np.ndarray]
    parents: np.ndarray
    counts: np.ndarray


class NgramTotals(NamedTuple):
    """Corpus-wide n-gram `counts`, and the mass `freed` by discounting their continuations."""

    counts: np.ndarray
    freed: np.ndarray


@dataclass(frozen=True)
class NgramCounts:
    """Distinct highest-order n-grams and their counts, stored as one file per shard in `folder`."""

    folder: str
    order: int
    discount: float
    sharding: ShardPartitioner

    def count(self, encoded_df: DataFrame) -> None:
        """Count n-grams and write the shard files, pre-aggregating each block before the shuffle."""
        key_names = ngram_column_names(self.order)

        def emit_block_counts(batches: Batches) -> Batches:
            for block, symbols in iter_block_ngrams(batches, self.order):
                keys = dict(zip(key_names, symbols, strict=True))
                combiner = packets.ShuffleCombiner(
                    self.sharding.shards_of(symbols), keys
                )
                yield combiner.packets(
                    block["block"], {"count": np.ones(len(symbols[0]), np.int8)}
                )

        def aggregate_and_write(received: pa.Table) -> pa.Table:
            columns = {name: packets.unpack(received, name) for name in key_names}
            keys = _sort_keys(list(columns.values()))
            sort_order = np.argsort(keys)
            starts = np.flatnonzero(run_start_mask(keys[sort_order]))
            columns = {
                name: column[sort_order[starts]] for name, column in columns.items()
            }
            columns["count"] = packets.sum_runs(
                packets.unpack(received, "count")[sort_order], starts
            )
            with create_file(self._file(received["destination"][0].as_py())) as file:
                options = {"use_dictionary": False, "use_byte_stream_split": True}
                pq.write_table(pa.table(columns), file, compression="zstd", **options)
            return received.select(["destination"]).slice(0, 1)

        schema = packets.packet_ddl([*key_names, "count"])
        placeholders = pa.table(self.sharding.placeholders(self.order))
        packets_df = encoded_df.select("block", "ids").mapInArrow(
            emit_block_counts, schema
        )
        packets_df = packets_df.union(
            encoded_df.sparkSession.createDataFrame(placeholders).coalesce(1)
        )
        written_df = packets_df.groupBy("destination").applyInArrow(
            aggregate_and_write, "destination long"
        )
        written_df.write.format("noop").mode("append").save()

    def exchange_totals(self, shards_df: DataFrame) -> DataFrame:
        """Aggregate totals across shards into reply packets for each shard `id`; see `with_totals`."""
        key_names = ngram_column_names(self.order - 1)
        value_names = NgramTotals._fields

        def emit_partial_totals(batches: Batches) -> Batches:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                levels = self._levels(shard)
                counts = np.concatenate([level.counts for level in levels[:-1]])
                freed = np.concatenate(
                    [self._freed(level, shard) for level in levels[1:]]
                )
                partial_totals = NgramTotals(
                    np.pad(counts, (0, len(freed))), np.pad(freed, (len(counts), 0))
                )
                yield self._mailing(levels).packets(shard, partial_totals._asdict())

        def aggregate_totals(received: pa.Table) -> pa.Table:
            group_ids, _ = pd.factorize(
                _sort_keys([packets.unpack(received, n) for n in key_names])
            )
            sums = {
                name: np.bincount(group_ids, packets.unpack(received, name))
                for name in value_names
            }
            totals = {
                name: total.astype(np.int64)[group_ids] for name, total in sums.items()
            }
            return pa.table(packets.build_replies(received, totals))

        partials_df = shards_df.mapInArrow(
            emit_partial_totals, packets.packet_ddl([*key_names, *value_names])
        )
        return partials_df.groupBy("destination").applyInArrow(
            aggregate_totals, packets.packet_ddl(value_names)
        )

    def with_totals(
        self, shard: int, replies: pa.Table
    ) -> Iterator[tuple[NgramLevel, NgramTotals, NgramTotals | None]]:
        """Iterate over a shard's levels with the totals of their n-grams and of their contexts."""
        levels = self._levels(shard)
        combiner = self._mailing(levels)
        split_points = np.cumsum(
            [len(level.counts) for level in (*levels[:-1], *levels[1:-1])]
        )
        counts = np.split(combiner.answers(replies, "counts"), split_points)
        freed = np.split(
            combiner.answers(replies, "freed") / self._exact.denominator, split_points
        )
        totals = list(map(NgramTotals, counts, freed))
        highest_order = NgramTotals(levels[-1].counts, np.zeros(len(levels[-1].counts)))
        lower_orders = totals[: self.order - 1]
        contexts = totals[self.order - 1 :]
        return zip(
            levels, [*lower_orders, highest_order], [None, *contexts], strict=True
        )

    @property
    def _exact(self) -> Fraction:
        """The discount as a fraction, whose denominator scales the freed counts to integers."""
        return Fraction(self.discount).limit_denominator()

    def _freed(self, level: NgramLevel, shard: int) -> np.ndarray:
        """Return each n-gram's discounted mass. Only a hot suffix's first shard reports its mass."""
        full_discount = self._exact.numerator
        first_shards = self.sharding.first_shards(level.symbols)
        discounts = np.minimum(level.counts * self._exact.denominator, full_discount)
        return np.where(
            first_shards < 0, discounts, full_discount * (first_shards == shard)
        )

    def _file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06d}.parquet"

    def _levels(self, shard: int) -> list[NgramLevel]:
        filesystem, path = locate(self._file(shard))
        table = pq.ParquetFile(path, filesystem=filesystem).read(use_threads=False)
        *symbols, counts = (column.to_numpy() for column in table.columns)
        levels = []
        is_run_start = np.zeros(len(counts), bool)
        parent_rows = np.zeros(1, np.int64)
        for lag, column in enumerate(symbols):
            is_run_start |= run_start_mask(column)
            rows = np.flatnonzero(is_run_start)
            # Exclude placeholders and n-grams that extend past the start of their text.
            is_valid = (column[rows] != UNKNOWN) & (
                (symbols[lag - 1][rows] != END) | (lag < 2)
            )
            rows, sums = rows[is_valid], packets.sum_runs(counts, rows)[is_valid]
            parents = np.searchsorted(parent_rows, rows, "right") - 1
            levels.append(
                NgramLevel([ids[rows] for ids in symbols[: lag + 1]], parents, sums)
            )
            parent_rows = rows
        return levels

    def _mailing(self, levels: Sequence[NgramLevel]) -> packets.ShuffleCombiner:
        """Build a combiner over each n-gram that can be a context, then each n-gram's context."""
        key_groups = [
            *(level.symbols for level in levels[:-1]),
            *(level.symbols[1:] for level in levels[1:]),
        ]
        keys, hashes = {}, 0
        for lag, name in enumerate(ngram_column_names(self.order - 1)):
            padded = [
                cols[lag] if lag < len(cols) else np.full_like(cols[0], UNKNOWN)
                for cols in key_groups
            ]
            keys[name] = np.concatenate(padded)
            hashes = _combine_hashes(hashes, keys[name])
        return packets.ShuffleCombiner((hashes >> 32) % self.sharding.shards, keys)


def _combine_hashes(hashes: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> 29) + symbols) * _HASH_MULTIPLIER


def _sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row as an order-preserving integer key that only equal rows share."""
    widths = [int(column.max(initial=0)).bit_length() for column in columns]
    keys = pd.factorize(columns[0], sort=True)[0] if sum(widths) > 63 else columns[0]
    for column, width in zip(columns[1:], widths[1:], strict=True):
        if int(keys.max(initial=0)).bit_length() + width > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << width | column
    return keys
