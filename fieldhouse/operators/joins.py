"""A skew-tolerant join, and prefilters that reduce a join's input."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, chain, count, islice, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from fieldhouse.functions.sql import quoted

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size. With four bits
# per key, the false positive rate is 1 in 200 for four million keys and 1 in 30 for eight million.
BLOOM_WORDS = 1 << 20
_BLOOM_BITS_PER_KEY = 4
# Maximum number of rows, of one or two ids each, to broadcast to avoid shuffling full rows.
BROADCAST_IDS = 1 << 20


def lookup(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns so that skewed keys in `rows` can be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and nothing downstream relies on its partitioning. It silently skips the split when `other` was
    just grouped by the join key or the result is about to be. Adding a hash of the key to the
    condition gives the join its own partitioning. Spark still broadcasts `other` if it is small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(rows.dtypes)
    left_keys = [quoted(name) for name in join_keys]
    used_names = {name.lower() for name in (*rows.columns, *other.columns)}
    unused_aliases = (
        alias for index in count() if (alias := f"_key{index}") not in used_names
    )
    right_keys = list(islice(unused_aliases, len(join_keys)))
    other = other.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtypes[name]}) AS {alias}"
            for name, alias in zip(join_keys, right_keys, strict=True)
        ),
        *(quoted(name) for name in other.columns if name not in join_keys),
    )
    conditions = [
        f"{left} = {right}" for left, right in zip(left_keys, right_keys, strict=True)
    ]
    conditions.append(f"hash({', '.join(left_keys)}) = hash({', '.join(right_keys)})")
    return rows.join(other, expr(" AND ".join(conditions)), how).drop(*right_keys)


def bloom_prefilter(
    rows: DataFrame, batch_df: DataFrame, key: Sequence[str], words: int = BLOOM_WORDS
) -> DataFrame:
    """Keep the `rows` whose key is in `batch_df`, plus a few false positives, without a shuffle.

    Joining the result to the batch then shuffles about as much data as the batch holds, however
    large `rows` is. The Bloom filter stores only its non-zero words, so it is small for a small
    batch; an oversized batch only raises the false positive rate.
    """
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({quoted(name)} AS {dtypes[name]})' for name in key)})"
    word_index = f"shiftrightunsigned({key_hash}, {6 * _BLOOM_BITS_PER_KEY}) % {words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * probe}) & 63))"
        for probe in range(_BLOOM_BITS_PER_KEY)
    )
    key_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key)
    grouped_by_word = batch_df.filter(key_not_null).groupBy(
        expr(f"{word_index} AS _word")
    )
    bloom_df = broadcast(grouped_by_word.agg(expr(f"bit_or({bit_mask}) AS _bits")))
    return rows.join(
        bloom_df,
        expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0"),
        "left_semi",
    )


def build_range_predicate(
    ids_df: DataFrame, column: str, ranges: int = 32, num_bins: int = 4096
) -> str:
    """Build a range predicate that covers all ids and lets a Parquet scan skip pages.

    The ids are grouped into equal-width bins, and the widest gaps between them are excluded.
    """
    min_id, max_id = ids_df.selectExpr(f"min({column})", f"max({column})").first()
    if min_id is None:
        return "false"
    grouped_by_bin = ids_df.groupBy(
        expr(f"{column} div {(max_id - min_id) // num_bins + 1}L").alias("bin")
    )
    bin_ranges = sorted(
        grouped_by_bin.agg(F.min(column), F.max(column)).dropna().drop("bin").collect()
    )
    gaps = [(prev_bin[1], next_bin[0]) for prev_bin, next_bin in pairwise(bin_ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: ranges - 1]
    bounds = sorted([min_id, *chain(*widest_gaps), max_id])
    return " OR ".join(
        f"{column} >= {lower}L AND {column} <= {upper}L"
        for lower, upper in batched(bounds, 2)
    )
