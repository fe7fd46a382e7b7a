"""Maintain bucketed tables and apply changes by rewriting only the affected buckets."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.functions.sql import quoted
from fieldhouse.model.spec import SEASON_COLUMN, Table
from fieldhouse.model.tables import TABLES_BY_NAME
from fieldhouse.session import concurrent_jobs
from fieldhouse.sources.layout import GRAIN, Layout, parse_partition_values
from fieldhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

GRAIN_SETTING = "spark.fieldhouse.bucketGrain"
# Maximum number of directories per bucket after a merge.
MAX_PILE = 8
# A merge rebuckets a table once its target bucket count reaches this multiple of the current one.
REBUCKET_GROWTH_FACTOR = 4


def choose_layout(spark: SparkSession, table: Table, rows: int) -> Layout:
    """Choose a bucket layout for an estimated row count, partitioned by season if it is in the key."""
    partition_column = SEASON_COLUMN if SEASON_COLUMN in table.key else None
    grain = int(spark.conf.get(GRAIN_SETTING, str(GRAIN)))
    return Layout.fitted(partition_column, table.bucket_keys, rows, grain)


def overwrite_table(
    transaction: Transaction, table: Table, rows: DataFrame, size: int | None = None
) -> None:
    """Overwrite the table with `rows`, bucketed for the row count `size` (computed if omitted)."""
    size = rows.count() if size is None else size
    transaction.lay_out(table.name, rows, choose_layout(rows.sparkSession, table, size))


def apply_changes(
    transaction: Transaction,
    name: str,
    deletes_df: DataFrame | None,
    inserts_df: DataFrame | None,
    key: Sequence[str] | None = None,
) -> None:
    """Delete the rows in `deletes_df` from a table and insert those in `inserts_df`.

    With a `key`, deletes match on it and need only the key and layout columns. Otherwise they match
    on all columns, and each removes one stored copy. Only buckets with deletes are read and
    rewritten; inserts into other buckets are appended as new files.
    """
    parts = [] if deletes_df is None else transaction.locate(name, deletes_df).parts
    df = transaction.read(name, parts)
    columns = [quoted(column) for column in df.columns]
    if parts and key:
        df = df.join(deletes_df.select(*key), list(key), "left_anti").select(columns)
    elif parts:
        df = df.exceptAll(deletes_df.select(columns))
    if inserts_df is not None:
        df = df.union(inserts_df.select(columns))
    if parts or inserts_df is not None:
        replace_parts(transaction, name, parts, df)


def replace_parts(
    transaction: Transaction,
    name: str,
    parts: Sequence[str],
    rows: DataFrame,
    gathered: bool = False,
) -> None:
    """Replace the given parts of a table with `rows`, preserving its layout.

    A new layout is chosen if the table was empty, or is unbucketed and being fully replaced.
    For `gathered`, see `Layout.arrange`.
    """
    current_parts = transaction.parts(name)
    needs_layout = not current_parts or (
        len(parts) == len(current_parts) and not transaction.layout(name).buckets
    )
    if needs_layout and name in TABLES_BY_NAME:
        overwrite_table(transaction, TABLES_BY_NAME[name], rows)
    else:
        transaction.append(name, rows, replacing=parts, gathered=gathered)
    log.info("Rewrote %d of the %d parts of %s", len(parts), len(current_parts), name)


def maintain_buckets(transaction: Transaction, table: Table) -> int:
    """Rebucket or compact a table as needed after inserts, and return its row count.

    Rebucketing requires at least fourfold row growth, so all such rewrites together cost a third
    more than the last one. Otherwise, the appended parts of each fragmented bucket are compacted
    to keep reads and updates cheap; the bucket's oldest directory is left untouched.
    """
    df = transaction[table.name]
    row_count = df.count()
    current_layout = transaction.layout(table.name)
    target_layout = choose_layout(df.sparkSession, table, row_count)
    if math.prod(target_layout.buckets.values()) >= REBUCKET_GROWTH_FACTOR * math.prod(
        current_layout.buckets.values()
    ):
        log.info("%s has outgrown its buckets", table.name)
        transaction.lay_out(table.name, df, target_layout)
    else:
        fragmented = _find_fragmented_buckets(transaction, table.name, above=MAX_PILE)
        _compact_parts(
            transaction,
            table.name,
            [part for bucket in fragmented for part in bucket[1:]],
        )
    return row_count


def compact_tables(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Compact the tables to one directory per bucket in a single commit, rebucketing as needed.

    If a table's bucket count still suits its size, only its fragmented buckets are rewritten.
    """
    with warehouse.transaction() as transaction, concurrent_jobs(
        warehouse.spark
    ) as submit:

        def compact(table: Table) -> None:
            df = transaction[table.name]
            target_layout = choose_layout(warehouse.spark, table, df.count())
            if target_layout != transaction.layout(table.name):
                transaction.lay_out(table.name, df, target_layout)
            else:
                fragmented = _find_fragmented_buckets(transaction, table.name, above=1)
                _compact_parts(
                    transaction,
                    table.name,
                    [part for bucket in fragmented for part in bucket],
                )

        for table in tables:
            submit(compact, table)


def _find_fragmented_buckets(
    transaction: Transaction, name: str, above: int
) -> list[list[str]]:
    """Return the parts, oldest first, of each bucket that has more than `above` parts."""
    parts_by_bucket = defaultdict(list)
    for part, directory in transaction.parts(name).items():
        parts_by_bucket[tuple(parse_partition_values(directory).values())].append(part)
    return [parts for parts in parts_by_bucket.values() if len(parts) > above]


def _compact_parts(transaction: Transaction, name: str, parts: Sequence[str]) -> None:
    if parts:
        replace_parts(
            transaction, name, parts, transaction.read(name, parts).hint("rebalance")
        )
