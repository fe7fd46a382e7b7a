"""Copy exported tables to an object store and record them in the manifest."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr

from fieldhouse.errors import MissingTableError, UnfinishedCommitError
from fieldhouse.functions.dates import timestamp_literal, utc_now
from fieldhouse.functions.sql import literal, literals
from fieldhouse.model.tables import MANIFEST, MANIFEST_FILES, TABLES_BY_NAME
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.operators.merge import select_stored_columns
from fieldhouse.plans.export import season_digests
from fieldhouse.session import concurrent_jobs, materialize
from fieldhouse.sources.folders import STAGING, Folder
from fieldhouse.sources.swaps import plan_swaps
from fieldhouse.sources.transfer import LISTING_SCHEMA, copy_parquet_files, list_folders
from fieldhouse.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

# `part` is the file's season partition, if any, and `rows_digest` covers all rows in that partition.
# `sent_by` is the id of the run that copied the file.
_FILES_DDL = (
    "target string, key_prefix string, table_name string, object_key string, location string,"
    " part string, rows_digest string, sent_by string, sha256 string, size_bytes bigint,"
    " row_count bigint"
)
_EXPORT_PATH_PATTERN = "([^/]+)/(?:([^/]+=[^/]+)/)?([^/]+)$"


def publish_tables(
    export: Snapshot,
    store_uri: str,
    warehouse: Warehouse,
    names: Sequence[str] = tuple(TABLES_BY_NAME),
    key_prefix: str = "",
    notes: Mapping | None = None,
    resend: bool = False,
) -> int:
    """Copy the exported files byte for byte, then replace their entries in the manifest.

    A table's key `<key_prefix><table>.parquet` is a folder with exactly the files that its entry
    describes. Files are staged first, so a run that stops during staging changes nothing. They are
    swapped into place as part of the manifest commit, which the next command completes if this run
    is killed. The manifest, with one entry per table and one per file, is stored in `warehouse`.

    Unless `resend` is set, a season partition is skipped if its rows are unchanged since the last
    upload and the store still lists its files with the recorded sizes. Returns the bytes uploaded.
    """
    store = Folder(warehouse.spark, store_uri)
    run_id = uuid.uuid4().hex[:12]
    staging_path = f"{STAGING}/version={run_id}"
    manifest_snapshot = warehouse.snapshot(patience=0)
    object_keys = {name: f"{key_prefix}{name}.parquet" for name in names}
    unchanged_partitions = (
        set()
        if resend
        else _find_unchanged_seasons(export, manifest_snapshot, store, object_keys)
    )
    try:
        files_df = _copy_files(
            export, names, unchanged_partitions, store, run_id, key_prefix
        )
        if unchanged_partitions:
            is_unchanged = concat_ws("/", "table_name", "part").isin(
                list(map("/".join, unchanged_partitions))
            )
            unchanged_files_df = manifest_snapshot[MANIFEST_FILES].filter(is_unchanged)
            files_df = files_df.unionByName(
                unchanged_files_df.selectExpr("*", "location AS target")
            )
        files_df = materialize(files_df)
        bytes_sent = expr(f"sum(IF(sent_by = '{run_id}', size_bytes, 0))")
        bytes_by_table = dict(files_df.groupBy("table_name").agg(bytes_sent).collect())
        if missing_tables := sorted(set(names) - set(bytes_by_table)):
            raise MissingTableError(
                f"The export holds no files of {', '.join(missing_tables)}"
            )
        with warehouse.transaction() as transaction, concurrent_jobs(
            warehouse.spark
        ) as submit:
            transaction.notes.update(notes or {})
            submit(
                _replace_manifest_entries,
                transaction,
                MANIFEST_FILES,
                names,
                files_df.drop("target"),
            )
            submit(
                _replace_manifest_entries,
                transaction,
                MANIFEST.name,
                names,
                _build_manifest_entries(files_df, store),
            )
            for name, key in object_keys.items():
                retained_partitions = [
                    partition
                    for table_name, partition in unchanged_partitions
                    if table_name == name
                ]
                transaction.swaps += plan_swaps(
                    store, key, f"{staging_path}/{name}", retained_partitions
                )
    except UnfinishedCommitError:
        raise
    except Exception:
        store.discard(staging_path)
        raise
    store.discard(staging_path)
    log.info(
        "Published %d tables, %d bytes sent",
        len(bytes_by_table),
        sum(bytes_by_table.values()),
    )
    return sum(bytes_by_table.values())


def diff_published_seasons(
    before: Snapshot, after: Snapshot, names: Sequence[str]
) -> DataFrame:
    """Compare the given tables' published season partitions between two manifest snapshots.

    Each season's `action` is `sent` (with its `bytes_sent`), `kept` or `removed`.
    """

    def summarize_seasons(snapshot: Snapshot) -> DataFrame:
        files_df = _read_season_files(snapshot).filter(
            f"table_name IN ({literals(names)})"
        )
        return files_df.groupBy("table_name", "part").agg(
            expr(
                "struct(max(sent_by) AS run, sum(size_bytes) AS size, sum(row_count) AS rows)"
            )
        )

    join_keys = ["table_name", "part"]
    return (
        summarize_seasons(before)
        .toDF(*join_keys, "was")
        .join(summarize_seasons(after).toDF(*join_keys, "now"), join_keys, "full")
        .selectExpr(
            "table_name",
            "try_cast(substring_index(part, '=', -1) AS int) AS season_id",
            "IF(now IS NULL, 'removed', IF(now.run <=> was.run, 'kept', 'sent')) AS action",
            "IF(action = 'sent', now.size, 0) AS bytes_sent",
            "coalesce(now.rows, 0) AS manifest_rows",
        )
    )


def _read_season_files(snapshot: Snapshot) -> DataFrame:
    if (
        MANIFEST_FILES in snapshot
        and "part" in (files_df := snapshot[MANIFEST_FILES]).columns
    ):
        return files_df.filter("part IS NOT NULL")
    return create_literal_df(snapshot.warehouse.spark, [], _FILES_DDL)


def _find_unchanged_seasons(
    export: Snapshot,
    manifest_snapshot: Snapshot,
    store: Folder,
    object_keys: Mapping[str, str],
) -> set[tuple[str, str]]:
    """Return the (table, partition) pairs whose digest and file listing both match the manifest."""
    exported_partitions = [
        (name, partition, digest, store.child(f"{key}/{partition}/"))
        for name, key in object_keys.items()
        for partition, digest in season_digests(export, name).items()
    ]
    if not exported_partitions:
        return set()
    schema = "table_name string, part string, rows_digest string, stem string"
    seasons_df = create_literal_df(export.warehouse.spark, exported_partitions, schema)
    expected_df = _read_season_files(manifest_snapshot).join(
        seasons_df, seasons_df.columns[:-1]
    )
    listing_df = (
        seasons_df.select("stem")
        .mapInArrow(list_folders, LISTING_SCHEMA)
        .filter("is_file")
    )
    mismatch_counts_df = (
        expected_df.selectExpr("stem", "location", "size_bytes AS size", "sha256")
        .join(listing_df, ["stem", "location", "size"], "full")
        .groupBy("stem")
        .agg(expr("count_if(sha256 IS NULL OR is_file IS NULL) AS files"))
    )
    unchanged_prefixes = {
        row.stem for row in mismatch_counts_df.filter("files = 0").collect()
    }
    return {
        (name, partition)
        for name, partition, _, prefix in exported_partitions
        if prefix in unchanged_prefixes
    }


def _compute_table_digests(files_df: DataFrame) -> DataFrame:
    """Combine file digests into one `sha256` per `table_name`; a single digest is used as is.

    The file digests are first hashed in 256 sorted groups, which keeps each collected list short.
    """

    def combine_digests(df: DataFrame, *group_columns: str) -> DataFrame:
        grouped_df = df.groupBy(*group_columns).agg(
            expr("sort_array(collect_list(sha256)) AS parts")
        )
        digest_sql = (
            "IF(size(parts) = 1, parts[0], sha2(concat_ws('', parts), 256)) AS sha256"
        )
        return grouped_df.selectExpr(*group_columns, digest_sql)

    digests_df = files_df.selectExpr("table_name", "sha256", "left(sha256, 2) AS lead")
    return combine_digests(
        combine_digests(digests_df, "table_name", "lead"), "table_name"
    )


def _copy_files(
    export: Snapshot,
    names: Sequence[str],
    unchanged_partitions: set[tuple[str, str]],
    store: Folder,
    run_id: str,
    key_prefix: str,
) -> DataFrame:
    """Copy the exported files to staging, skipping unchanged partitions.

    Spark's file listing bin-packs the files into tasks by size without reading their contents.
    """
    spark = export.warehouse.spark
    folders = []
    digest_map_args = []
    for name in names:
        folders += export.folders(
            name,
            [p for p in export.parts(name) if (name, p) not in unchanged_partitions],
        )
        for partition, digest in season_digests(export, name).items():
            digest_map_args += [f"{name}/{partition}", digest]
    if not folders:
        return create_literal_df(spark, [], _FILES_DDL)
    table_name, partition, file_name = (
        f"regexp_extract(path, '{_EXPORT_PATH_PATTERN}', {n})" for n in (1, 2, 3)
    )
    relative_path_sql = f"concat_ws('/', nullif({partition}, ''), {file_name})"
    digest_map_sql = f"CAST(map({literals(digest_map_args)}) AS map<string,string>)"
    staging_uri_sql = literal(store.child(f"{STAGING}/version={run_id}"))
    return (
        spark.read.load(folders, format="binaryFile")
        .selectExpr(
            "path AS source",
            f"concat_ws('/', {staging_uri_sql}, {table_name}, {relative_path_sql}) AS target",
            f"{literal(key_prefix)} AS key_prefix",
            f"{table_name} AS table_name",
            f"concat(key_prefix, table_name, '.parquet/', {relative_path_sql}) AS object_key",
            f"concat({literal(store.uri)}, '/', object_key) AS location",
            f"nullif({partition}, '') AS part",
            f"{digest_map_sql}[concat(table_name, '/', part)] AS rows_digest",
            f"'{run_id}' AS sent_by",
        )
        .mapInArrow(copy_parquet_files, _FILES_DDL)
    )


def _build_manifest_entries(files_df: DataFrame, store: Folder) -> DataFrame:
    """Build one entry per table. ETags exist only per object, so the first file's is used."""
    first_files = files_df.groupBy("table_name").agg(F.min("target")).collect()
    etags = [
        (name, store.etag(file_uri.removeprefix(f"{store.uri}/")))
        for name, file_uri in first_files
    ]
    etags_df = create_literal_df(
        files_df.sparkSession, etags, "table_name string, etag string"
    )
    entries_df = (
        files_df.groupBy("key_prefix", "table_name")
        .agg(
            expr("sum(size_bytes) AS size_bytes"),
            expr("sum(row_count) AS row_count"),
            expr("count(*) AS file_count"),
        )
        .join(_compute_table_digests(files_df), "table_name")
        .join(etags_df, "table_name")
        .selectExpr(
            "*",
            "concat(key_prefix, table_name, '.parquet') AS object_key",
            f"concat({literal(store.uri)}, '/', object_key) AS location",
            f"{literal(urlsplit(store.uri).netloc)} AS bucket",
            f"{literal(store.uri)} AS endpoint",
            f"{timestamp_literal(utc_now())} AS uploaded_at",
        )
    )
    return select_stored_columns(entries_df, MANIFEST)


def _replace_manifest_entries(
    transaction: Transaction, manifest: str, names: Sequence[str], entries: DataFrame
) -> None:
    if manifest in transaction:
        other_entries_df = transaction[manifest].filter(
            f"table_name NOT IN ({literals(names)})"
        )
        entries = entries.unionByName(other_entries_df, allowMissingColumns=True)
    transaction.replace(manifest, entries.hint("rebalance"))
