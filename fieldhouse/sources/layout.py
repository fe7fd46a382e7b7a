"""Partitioning by season and hash bucket, to limit the data that updates and lookups touch.

    season_id=2026/team_id_bucket=3/player_id_bucket=1/part-*.parquet

The bucket count scales with the square root of the row count, so file count and file size grow
together and each key touches a shrinking fraction of the table. Rows are sorted by key within each
file. With multiple keys, the buckets form a grid and rows are Z-ordered by the key hashes, which are
stored as extra columns so that Parquet page statistics support data skipping on either key.
Hashing requires no sampling, and a hot key is spread across the other key's buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fieldhouse.functions.sql import array_of

# A table with n buckets averages at least n * GRAIN rows per bucket.
GRAIN = 1024
MAX_BUCKETS = 4096
# Holds the `Layout.position` sort key for rows that are already in file sort order.
POSITION_COLUMN = "_position"

_HASH_BITS = 16
_Z_ORDER_PAGE_ROWS = 512
_MAX_RANGES = 32
# A bucket is skewed if its row count exceeds this multiple of the average.
_BUCKET_OVERLOAD_FACTOR = 3


class ScanFilter(NamedTuple):
    """The `parts` that may contain the lookup keys, and a SQL `condition` their rows satisfy."""

    parts: list[str]
    condition: str


@dataclass(frozen=True)
class Layout:
    """Partitioning by `partition_column`, then by hash, with a count in `buckets` per integer key."""

    partition_column: str | None = None
    buckets: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def fitted(
        cls,
        partition_column: str | None,
        keys: Sequence[str],
        row_count: int,
        grain: int = GRAIN,
    ) -> Layout:
        """Return a layout sized for approximately `row_count` rows."""
        bucket_bits = (
            min(max(math.isqrt(row_count // grain), 1), MAX_BUCKETS).bit_length() - 1
        )
        bucket_counts = {
            key: 1 << (bucket_bits + index) // len(keys)
            for index, key in enumerate(keys)
        }
        return cls(partition_column, bucket_counts)

    @property
    def bucket_count(self) -> int:
        """Total number of buckets across all keys."""
        return math.prod(self.buckets.values())

    @property
    def bucket_number(self) -> str:
        """SQL expression for a row's combined bucket ID, in the range [0, `bucket_count`)."""
        expr = "0"
        for key, num_buckets in self.buckets.items():
            expr = f"({expr} * {num_buckets} + {_bucket_expr(key, num_buckets)})"
        return expr

    @property
    def hash_columns(self) -> dict[str, str]:
        """Mapping of each Z-order key to the column that stores its hash."""
        return {key: f"_{key}_hash" for key in self.buckets if len(self.buckets) > 1}

    @property
    def position(self) -> str:
        """SQL expression for the sort key within a file. Depends only on the bucket keys."""
        hash_exprs = [_hash_expr(key) for key in self.hash_columns]
        return _z_order_expr(hash_exprs) if hash_exprs else next(iter(self.buckets))

    @property
    def write_options(self) -> dict[str, int]:
        """Parquet writer options. Z-ordering needs small pages for fine-grained data skipping."""
        return (
            {"parquet.page.row.count.limit": _Z_ORDER_PAGE_ROWS}
            if self.hash_columns
            else {}
        )

    def levels(self, available_columns: Sequence[str]) -> dict[str, str]:
        """Map each partition column derivable from `available_columns` to its SQL expression."""
        partition_exprs = {
            name: name for name in available_columns if name == self.partition_column
        }
        return partition_exprs | {
            f"{key}_bucket": _bucket_expr(key, num_buckets)
            for key, num_buckets in self.buckets.items()
            if num_buckets > 1 and key in available_columns
        }

    def home(self, columns: Sequence[str]) -> str:
        """Return a SQL expression for a row's partition path, in `get_partition_path` format."""
        partition_exprs = self.levels(columns).items()
        segments = (
            f"'{name}=' || {folder_value(sql)} || '/'" for name, sql in partition_exprs
        )
        return " || ".join(["'/'", *segments])

    def fills_evenly(self, keys_df: DataFrame) -> bool:
        """Return whether the non-null keys are distributed across buckets without skew."""
        bucket_ids_df = keys_df.dropna(subset=list(self.buckets)).selectExpr(
            f"{self.bucket_number} AS n"
        )
        bucket_sizes_df = bucket_ids_df.groupBy("n").count()
        max_bucket_rows, total_rows = bucket_sizes_df.selectExpr(
            "max(count)", "sum(count)"
        ).first()
        return (
            not total_rows
            or max_bucket_rows * self.bucket_count
            <= _BUCKET_OVERLOAD_FACTOR * total_rows
        )

    def arrange(
        self, df: DataFrame, partition_exprs: Mapping[str, str], gathered: bool
    ) -> DataFrame:
        """Add the partition columns, rebalance by them and sort within partitions.

        Oversized partitions are split across tasks. Set `gathered` to skip the shuffle when rows
        are already co-located, such as when read from this layout. If they are also sorted by
        `POSITION_COLUMN`, Spark skips the sort and the writer splits them by partition.
        """
        hash_exprs = {
            column: _hash_expr(key) for key, column in self.hash_columns.items()
        }
        df = df.withColumns(
            {
                name: F.expr(sql)
                for name, sql in {**hash_exprs, **partition_exprs}.items()
            }
        )
        if gathered and POSITION_COLUMN in df.columns:
            return df.sortWithinPartitions(POSITION_COLUMN).drop(POSITION_COLUMN)
        if self.bucket_count > 1 and not gathered:
            df = df.hint("rebalance", *partition_exprs)
        if hash_exprs:
            # Compute the Z-order value as a column to avoid re-evaluating it on every comparison.
            df = df.withColumn("_z_order", F.expr(_z_order_expr(list(hash_exprs))))
            return df.sortWithinPartitions(*partition_exprs, "_z_order").drop(
                "_z_order"
            )
        return (
            df.sortWithinPartitions(*partition_exprs, *self.buckets)
            if self.buckets
            else df
        )

    def locate(self, part_paths: Mapping[str, str], keys_df: DataFrame) -> ScanFilter:
        """Prune `part_paths` to the parts that may contain the keys, and build a row filter.

        `keys_df` may omit some layout columns. Only one row per partition is collected to the
        driver, regardless of the number of keys.
        """
        partition_exprs = self.levels(keys_df.columns)
        sort_exprs = {key: key for key in self.buckets if key in keys_df.columns}
        sort_exprs |= {
            self.hash_columns[k]: _hash_expr(k) for k in sort_exprs if self.hash_columns
        }
        partition_values_expr = array_of(map(folder_value, partition_exprs.values()))
        min_max_exprs = (
            f"struct(min({sql}), max({sql})) AS {name}"
            for name, sql in sort_exprs.items()
        )
        grouped_keys = keys_df.groupBy(F.expr(partition_values_expr).alias("folder"))
        partition_stats = grouped_keys.agg(
            count("*"), *map(F.expr, min_max_exprs)
        ).collect()

        target_partitions = {tuple(row.folder) for row in partition_stats}
        matching_parts = [
            p
            for p, path in part_paths.items()
            if tuple(map(parse_partition_values(path).get, partition_exprs))
            in target_partitions
        ]
        predicates = [
            _range_predicate(name, {row[name] for row in partition_stats})
            for name in sort_exprs
        ]
        return ScanFilter(matching_parts, " AND ".join(["true", *predicates]))


def folder_value(number: str) -> str:
    """Return SQL that formats a nullable integer as Spark does in partition directory names."""
    return f"coalesce(string({number}), '__HIVE_DEFAULT_PARTITION__')"


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse partition values from a path, ignoring the commit's `version` and `verdict`."""
    partition_values = dict(
        segment.split("=", 1) for segment in path.split("/") if "=" in segment
    )
    return {
        name: value
        for name, value in partition_values.items()
        if name not in ("version", "verdict")
    }


def get_partition_path(path: str) -> str:
    """Return the partition segments of a path, with leading and trailing slashes."""
    return "/" + "".join(
        f"{name}={value}/" for name, value in parse_partition_values(path).items()
    )


def _hash_expr(key: str) -> str:
    return f"int(xxhash64(bigint({key})) & {(1 << _HASH_BITS) - 1})"


def _bucket_expr(key: str, num_buckets: int) -> str:
    return f"shiftright({_hash_expr(key)} * {num_buckets}, {_HASH_BITS})"


def _z_order_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that interleaves the columns' bits into a Z-order value."""
    return " | ".join(
        "({})".format(
            " | ".join(
                f"shiftleft({name} & {1 << bit}L, {bit * (len(columns) - 1) + index})"
                for bit in range(_HASH_BITS)
            )
        )
        for index, name in enumerate(columns)
    )


def _range_predicate(column: str, ranges: set[tuple[int, int]]) -> str:
    ranges = sorted(bounds for bounds in ranges if bounds[0] is not None)
    if len(ranges) > _MAX_RANGES:
        ranges = [(ranges[0][0], max(high for _, high in ranges))]
    predicates = (f"{column} >= {low} AND {column} <= {high}" for low, high in ranges)
    return f"({' OR '.join(['false', *predicates])})"
