"""Maintain the manifest of published files and use it to verify and read them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldhouse.errors import MissingTableError, VerificationError
from fieldhouse.functions.sql import literal, literals, quoted, row_of
from fieldhouse.model.tables import APPLIED_UPLOADS, MANIFEST, MANIFEST_FILES
from fieldhouse.operators.joins import lookup
from fieldhouse.session import concurrent_jobs, materialize, materialize_to_files
from fieldhouse.sources import transfer
from fieldhouse.sources.copies import Tables
from fieldhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPLOAD_MANIFEST = "upload_manifest"
_MANIFEST_KEY = ("key_prefix", "table_name")
_DEFAULT_OBJECT_KEY_SQL = "concat(key_prefix, table_name, '.parquet')"
_UPLOAD_COLUMNS = tuple(
    "upload_id object_key bucket endpoint sha256 etag size_bytes row_count uploaded_at".split()
)
_FINGERPRINT_EXPRS = (
    "bigint(length(content)) AS actual_size",
    "substring(content, 1, 4) AS magic",
    "sha2(content, 256) AS actual_sha256",
)
_STATUS_SQL = """CASE
    WHEN table_name IS NULL THEN 'no_manifest_row'
    WHEN actual_size IS NULL THEN 'unreadable'
    WHEN actual_size <> size_bytes THEN 'size_mismatch'
    WHEN magic <> binary('PAR1') THEN 'bad_magic'
    WHEN actual_sha256 <> sha256 THEN 'sha256_mismatch'
    ELSE 'ok' END"""


class PublishedRows(NamedTuple):
    """The `rows` read from verified objects, and the `skipped` objects with their status."""

    rows: DataFrame
    skipped: DataFrame


def build_current_manifest(upload_log_df: DataFrame) -> DataFrame:
    """Return the latest upload per key prefix and table, with the number of distinct `uploads`."""
    return _latest(_deduplicate_uploads(upload_log_df))


def apply_upload_log(warehouse: Warehouse, upload_log_df: DataFrame) -> DataFrame:
    """Merge a batch of the upload log into the stored manifest and return the updated manifest.

    Applied upload ids are tracked, so batches may overlap and arrive in any order.
    """
    with warehouse.transaction() as transaction, concurrent_jobs(
        warehouse.spark
    ) as submit:
        uploads_df = _deduplicate_uploads(upload_log_df)
        entries_df = uploads_df
        if UPLOAD_MANIFEST in transaction:
            uploads_df = uploads_df.join(
                transaction[APPLIED_UPLOADS], "upload_id", "left_anti"
            )
            entries_df = transaction[UPLOAD_MANIFEST].unionByName(uploads_df)
        submit(transaction.replace, UPLOAD_MANIFEST, _latest(entries_df))
        submit(transaction.append, APPLIED_UPLOADS, uploads_df.select("upload_id"))
    return transaction[UPLOAD_MANIFEST]


def list_artifacts(manifest_df: DataFrame) -> DataFrame:
    """Return the manifest sorted by key prefix and table name."""
    return manifest_df.drop("upload_id").orderBy(*_MANIFEST_KEY)


def verify_objects(manifest_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Verify a bucket listing with `object_key` and `content` against the manifest.

    Reports the first failing check per entry, plus objects missing from the manifest. Contents are
    reduced to size, magic bytes and digest during the scan, so they are never shuffled.
    """
    return _verify(
        manifest_df, objects_df.selectExpr("object_key", *_FINGERPRINT_EXPRS)
    )


def verify_files(
    files_df: DataFrame, search_paths_df: DataFrame | None = None
) -> DataFrame:
    """Verify the object store's files against the per-file manifest of `publish_tables`.

    Runs the same checks as `verify_objects`. The store is listed under each table's key, or under
    each `endpoint` and `key` in `search_paths_df` if given, so untracked files are found as well.
    """
    if search_paths_df is None:
        search_paths_df = files_df.selectExpr(
            "left(location, length(location) - length(object_key) - 1) AS endpoint",
            f"concat({_DEFAULT_OBJECT_KEY_SQL}, '/') AS key",
        ).distinct()
    prefixes_df = search_paths_df.selectExpr(
        "endpoint", "concat(endpoint, '/', key) AS stem"
    )
    fingerprints_df = (
        prefixes_df.mapInArrow(transfer.list_folders, transfer.LISTING_SCHEMA)
        .where("is_file")
        .transform(lookup, prefixes_df, "stem")
        .selectExpr(
            "substring(location, length(endpoint) + 2) AS object_key", "location"
        )
        .repartition(
            files_df.sparkSession.sparkContext.defaultParallelism, "object_key"
        )
        .distinct()
        .mapInArrow(
            transfer.fingerprint_files,
            "object_key string, actual_size bigint, magic binary, actual_sha256 string",
        )
    )
    return _verify(files_df, fingerprints_df)


def verify_tables(
    manifest_df: DataFrame, verification_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    """Summarize `verification_df` for each `key_prefix` and `table_name` in `expected_df`.

    A table missing from the manifest fails as `no_manifest_row`. Untracked objects whose key starts
    with the table's key are counted in `stray_objects`; they do not affect its status.
    """
    verification_df = materialize(verification_df)
    failures_df = (
        verification_df.where("table_name IS NOT NULL AND NOT ok")
        .groupBy(*_MANIFEST_KEY)
        .agg(expr("min_by(status, object_key) AS failure"))
    )
    suffix_occurrences_sql = "sequence(1, regexp_count(object_key, '[.]parquet'))"
    untracked_df = (
        verification_df.where("table_name IS NULL AND contains(object_key, '.parquet')")
        .selectExpr("*", f"explode({suffix_occurrences_sql}) AS ending")
        .groupBy(
            expr(
                "concat(substring_index(object_key, '.parquet', ending), '.parquet') key"
            )
        )
        .agg(expr("count(*) AS stray_objects"), expr("sum(actual_size) AS stray_bytes"))
    )
    return (
        expected_df.selectExpr(*_MANIFEST_KEY, f"{_DEFAULT_OBJECT_KEY_SQL} AS key")
        .join(
            manifest_df.select(*_MANIFEST_KEY, "object_key"),
            list(_MANIFEST_KEY),
            "left",
        )
        .join(failures_df, list(_MANIFEST_KEY), "left")
        .join(untracked_df, "key", "left")
        .selectExpr(
            *_MANIFEST_KEY,
            "object_key",
            "IF(object_key IS NULL, 'no_manifest_row', coalesce(failure, 'ok')) AS status",
            "status = 'ok' AS ok",
            "coalesce(stray_objects, 0) AS stray_objects",
            "coalesce(stray_bytes, 0) AS stray_bytes",
        )
    )


def build_expected_tables(
    prefixes_df: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Return one row per combination of distinct `key_prefix` and table name."""
    table_name_sql = (
        f"explode(array({literals(dict.fromkeys(table_names))})) AS table_name"
    )
    return (
        prefixes_df.select("key_prefix")
        .distinct()
        .selectExpr("key_prefix", table_name_sql)
    )


def verify_published_tables(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    """Run `verify_tables` on the output of `publish_tables`, under the manifest's key prefixes."""
    if MANIFEST_FILES not in tables:
        raise MissingTableError(
            f"{', '.join(table_names)} have not been published, nor has any table"
        )
    manifest_df = tables[MANIFEST.name]
    expected_df = build_expected_tables(manifest_df, table_names)
    endpoints_df = manifest_df.select("key_prefix", "endpoint").distinct()
    search_paths_df = expected_df.join(endpoints_df, "key_prefix").selectExpr(
        "endpoint", f"{_DEFAULT_OBJECT_KEY_SQL} AS key"
    )
    files_df = tables[MANIFEST_FILES].where(f"table_name IN ({literals(table_names)})")
    return verify_tables(
        manifest_df, verify_files(files_df, search_paths_df), expected_df
    )


def count_by_status(verification_df: DataFrame) -> dict[str, int]:
    """Return the number of objects per status."""
    return dict(sorted(verification_df.groupBy("status").count().collect()))


def read_verified_objects(
    manifest_df: DataFrame,
    objects_df: DataFrame,
    table_name: str,
    columns: str,
    limit: int | None = None,
) -> PublishedRows:
    """Read one table across all key prefixes, using only objects that pass verification.

    `columns` is the DDL schema of the columns to read. Objects are first filtered by key suffix
    and verified by fingerprint. Only then are contents fetched for decoding. They are joined on
    their digest, which guarantees that the decoded bytes are the ones that were verified.
    """
    entries_df = materialize_to_files(
        manifest_df.where(f"table_name = {literal(table_name)}")
    )
    suffix_sql = f"right(object_key, {len(table_name) + len('.parquet')}) AS ending"
    suffixes_df = materialize_to_files(entries_df.selectExpr(suffix_sql).distinct())
    candidates_df = objects_df.selectExpr("object_key", "content", suffix_sql).join(
        suffixes_df, "ending", "left_semi"
    )
    verification_df = materialize_to_files(
        entries_df.join(
            candidates_df.selectExpr("object_key", *_FINGERPRINT_EXPRS),
            "object_key",
            "left",
        ).selectExpr("key_prefix", "object_key", "sha256", f"{_STATUS_SQL} AS status")
    )
    decode = partial(
        transfer.decode_parquet, columns=to_arrow_schema(StructType.fromDDL(columns))
    )
    decoded_df = (
        candidates_df.withColumn("sha256", sha2("content", 256))
        .join(verification_df.where("status = 'ok'"), ["object_key", "sha256"])
        .select("key_prefix", "content")
        .mapInArrow(decode, f"key_prefix string, {columns}")
    )
    skipped_df = verification_df.where("status <> 'ok'").drop("sha256")
    for status, skipped_count in count_by_status(skipped_df).items():
        log.warning("Skipped %d objects of %s: %s", skipped_count, table_name, status)
    return PublishedRows(
        decoded_df if limit is None else decoded_df.limit(limit), skipped_df
    )


def read_published_table(
    tables: Tables,
    table_name: str,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read a table uploaded by `publish_tables`, after verifying all of its files."""
    table_filter = f"table_name = {literal(table_name)}"
    entry = tables[MANIFEST.name].where(table_filter).first()
    if entry is None:
        raise MissingTableError(f"{table_name} has not been published")
    files_df = tables[MANIFEST_FILES].where(table_filter)
    if failures := count_by_status(verify_files(files_df).where("NOT ok")):
        raise VerificationError(
            f"Published files of {table_name} are damaged: {failures}"
        )
    df = files_df.sparkSession.read.parquet(entry.location)
    df = df.selectExpr(*map(quoted, columns)) if columns else df
    return df if limit is None else df.limit(limit)


def read_unverified_tables(manifest_df: DataFrame) -> dict[str, DataFrame]:
    """Read every table from the location in its manifest entry, without verification."""
    spark = manifest_df.sparkSession
    with concurrent_jobs(spark) as submit:
        read_futures = {
            name: submit(spark.read.parquet, location)
            for name, location in manifest_df.select("table_name", "location").collect()
        }
    return {name: future.result() for name, future in read_futures.items()}


def _deduplicate_uploads(upload_log_df: DataFrame) -> DataFrame:
    etag = expr("""nullif(trim(BOTH '"' FROM etag), '')""")
    uploads_df = (
        upload_log_df.select(*_MANIFEST_KEY, *_UPLOAD_COLUMNS)
        .distinct()
        .withColumn("etag", etag)
    )
    return uploads_df.selectExpr("*", "1L AS uploads")


def _latest(uploads_df: DataFrame) -> DataFrame:
    return (
        uploads_df.groupBy(*_MANIFEST_KEY)
        .agg(
            expr(
                f"max_by({row_of(_UPLOAD_COLUMNS)}, struct(uploaded_at, upload_id)) AS latest"
            ),
            expr("sum(uploads) AS uploads"),
        )
        .select(*_MANIFEST_KEY, "latest.*", "uploads")
    )


def _verify(manifest_df: DataFrame, fingerprints_df: DataFrame) -> DataFrame:
    return (
        manifest_df.join(fingerprints_df, "object_key", "full")
        .selectExpr(
            "object_key",
            *_MANIFEST_KEY,
            f"{_STATUS_SQL} AS status",
            "size_bytes AS expected_size",
            "actual_size",
        )
        .selectExpr("*", "status = 'ok' AS ok")
    )
