"""Incrementally sync a replica with the primary by applying only the differences."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fieldhouse.errors import ConfigurationError, VerificationError
from fieldhouse.model.tables import MANIFEST, MANIFEST_FILES, TABLES_BY_NAME
from fieldhouse.operators.digests import (
    BUCKETS,
    FOLDER,
    SURPLUS,
    Difference,
    closes,
    find_difference_by_folder,
)
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.plans.changes import apply_changes
from fieldhouse.plans.replicate import copy_table, replicated_names
from fieldhouse.session import concurrent_jobs, materialize_to_files
from fieldhouse.sources.copies import Tables, is_jdbc_url
from fieldhouse.sources.layout import Layout, get_partition_path
from fieldhouse.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

_REPORT_COUNT_COLUMNS = ("inserted", "updated", "deleted", "unchanged", "replica_rows")
_ROW_ID_COLUMNS = {
    table.name: table.row_id for table in (*TABLES_BY_NAME.values(), MANIFEST)
}
_ROW_ID_COLUMNS[MANIFEST_FILES] = "object_key"
# Spark error classes raised for a corrupt or missing file or directory.
_READ_ERROR_CLASSES = ("FAILED_READ_FILE", "PATH_NOT_FOUND")
# Duplicates of a row are generated in chunks of at most this size to bound memory use.
_REPEAT_CHUNK_SIZE = 10_000
# Sentinel path for a row stored in the wrong partition, where lookups and updates would miss it.
_MISPLACED = "astray"


class _MisplacedRowsError(Exception):
    """Raised when replica rows are stored in the wrong partition."""


def resync_replica(
    spark: SparkSession,
    primary: Tables,
    replica: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Sync the named tables (all by default) in a replica directory with the primary.

    The diff is computed from the data on both sides. For matching tables, only digests are exchanged
    and no files change. Otherwise, only mismatched buckets are read again, and only those with stale
    rows are rewritten. All changes are committed atomically once their checksums match the
    primary's; this check reads only the rewritten buckets. A table is copied in full only if its
    replica is missing or unreadable, has a different schema, has rows in the wrong buckets, or has
    a pending merge.

    Returns per-table counts of `inserted`, `updated`, `deleted` and `unchanged` rows, matched by row
    id, and the verified `replica_rows` count.
    """
    if is_jdbc_url(replica):
        raise ConfigurationError(
            "Only a folder can be resynced; replicate a database instead"
        )
    with Warehouse(spark, replica).transaction() as transaction, concurrent_jobs(
        spark
    ) as submit:
        if not names:
            names = replicated_names(primary)
            for stale_name in set(transaction) - set(names):
                transaction.forget(stale_name)
        futures = [submit(_resync_table, transaction, primary, name) for name in names]
    schema = ", ".join(
        ["table_name string", *(f"{name} bigint" for name in _REPORT_COUNT_COLUMNS)]
    )
    return create_literal_df(spark, [future.result() for future in futures], schema)


def _resync_table(transaction: Transaction, primary: Tables, name: str) -> tuple:
    diff = _diff_table(primary, transaction, name)
    if diff is None:
        copied_count = copy_table(transaction, primary, name)
        return name, copied_count, 0, 0, 0, copied_count
    if diff.rows is None:
        return name, 0, 0, 0, diff.left_rows, diff.right_rows

    diff_df = materialize_to_files(diff.rows)
    inserted, updated, deleted = _count_changes(diff_df, _ROW_ID_COLUMNS.get(name))
    new_df = _repeat_rows(diff_df, SURPLUS) if inserted or updated else None
    stale_df = _repeat_rows(diff_df, f"-{SURPLUS}") if deleted or updated else None
    before = Snapshot(
        transaction.warehouse, transaction.version, transaction.tables, {}
    )
    apply_changes(transaction, name, stale_df, new_df)
    _verify_resync(name, diff, before, transaction)
    return (
        name,
        inserted,
        updated,
        deleted,
        diff.right_rows - updated - deleted,
        diff.left_rows,
    )


def _verify_resync(
    name: str, diff: Difference, before: Snapshot, after: Snapshot
) -> None:
    """Read back the added and removed parts and verify that they account for the entire diff."""
    old = before.parts(name).items()
    new = after.parts(name).items()
    removed_df = before.read(name, dict(old - new))
    added_df = after.read(name, dict(new - old))
    if not closes(diff, removed_df, added_df):
        raise VerificationError(f"The replica of {name} differs from the primary")


def _diff_table(
    primary: Tables, transaction: Transaction, name: str
) -> Difference | None:
    """Return the diff between the primary and replica tables, or None if a full copy is needed."""
    if name not in transaction or transaction.tables[name].merge:
        return None
    read_primary = partial(_read_primary_rows, primary, name, transaction.layout(name))
    folders = {
        get_partition_path(folder) for folder in transaction.parts(name).values()
    }
    buckets_per_folder = max(BUCKETS // max(len(folders), 1), 1)
    try:
        if transaction.read(name, ()).dtypes == read_primary(()).drop(FOLDER).dtypes:
            read_replica = partial(_read_replica_rows, transaction, name)
            return find_difference_by_folder(
                read_primary, read_replica, buckets_per_folder
            )
    except _MisplacedRowsError:
        log.warning(
            "Some rows of %s lie in the wrong buckets, so it is copied whole", name
        )
    except (PySparkException, Py4JJavaError) as error:
        if not any(error_class in str(error) for error_class in _READ_ERROR_CLASSES):
            raise
        log.warning("Some files of %s cannot be read, so it is copied whole", name)
    return None


def _read_primary_rows(
    primary: Tables, name: str, layout: Layout, folders: Collection[str] | None
) -> DataFrame:
    """Read primary rows for the given replica partitions, with a full scan if the layouts differ."""
    table_metadata = isinstance(primary, Snapshot) and primary.tables.get(name)
    can_prune = (
        table_metadata and not table_metadata.merge and primary.layout(name) == layout
    )
    df = _read_folders(primary, name, folders) if can_prune else primary[name]
    df = df.selectExpr("*", f"{layout.home(df.columns)} AS {FOLDER}")
    return df if can_prune or folders is None else df.filter(col(FOLDER).isin(*folders))


def _read_replica_rows(
    replica: Snapshot, name: str, folders: Collection[str] | None
) -> DataFrame:
    if folders and _MISPLACED in folders:
        raise _MisplacedRowsError
    df = _read_folders(replica, name, folders)
    expected_path = replica.layout(name).home(df.columns)
    folder_expr = f"IF(contains(input_file_name(), {expected_path}), {expected_path}, '{_MISPLACED}')"
    return df.selectExpr("*", f"{folder_expr} AS {FOLDER}")


def _read_folders(
    snapshot: Snapshot, name: str, folders: Collection[str] | None
) -> DataFrame:
    if folders is None:
        return snapshot[name]
    parts = snapshot.parts(name).items()
    return snapshot.read(
        name, [part for part, path in parts if get_partition_path(path) in folders]
    )


def _count_changes(diff_df: DataFrame, row_id: str | None) -> tuple[int, int, int]:
    """Count inserts, updates and deletes; an added and a removed row sharing an id are one update."""
    return (
        diff_df.groupBy(expr(row_id or f"{SURPLUS} > 0"))
        .agg(
            expr(f"sum(greatest({SURPLUS}, 0)) AS coming"),
            expr(f"sum(greatest(-{SURPLUS}, 0)) AS going"),
        )
        .selectExpr("*", "least(coming, going) AS paired")
        .selectExpr("sum(coming - paired)", "sum(paired)", "sum(going - paired)")
        .fillna(0)
        .first()
    )


def _repeat_rows(diff_df: DataFrame, count_expr: str) -> DataFrame:
    """Repeat each row the number of times given by the SQL `count_expr`, with no upper limit."""
    chunks_df = diff_df.filter(f"{count_expr} > 0").selectExpr(
        "*", f"explode(sequence({count_expr}, 1, -{_REPEAT_CHUNK_SIZE})) AS _left"
    )
    repeat_expr = (
        f"explode(array_repeat(true, int(least(_left, {_REPEAT_CHUNK_SIZE})))) AS _copy"
    )
    return chunks_df.selectExpr("*", repeat_expr).drop(SURPLUS, "_left", "_copy")
