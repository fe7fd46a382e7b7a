"""Restore the data tables using only the manifest and the published files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from fieldhouse.errors import MissingTableError, VerificationError
from fieldhouse.functions.sql import literal, literals
from fieldhouse.model.spec import Table
from fieldhouse.model.tables import (
    DATA_TABLES,
    MANIFEST,
    MANIFEST_FILES,
    TABLES_BY_NAME,
)
from fieldhouse.operators.export_types import from_export_types, count_round_trip_losses
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.plans.changes import overwrite_table
from fieldhouse.plans.load import PROGRESS_KEY
from fieldhouse.plans.manifest import count_by_status, verify_files
from fieldhouse.session import concurrent_jobs, tuned
from fieldhouse.sources.copies import Tables
from fieldhouse.sources.folders import Folder
from fieldhouse.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

_LOSSES_DDL = "imported_rows bigint, identical_rows bigint, rounded_values bigint, nulled_values bigint"


def import_published(
    manifest_source: Tables, target: Warehouse, store: str | None = None
) -> Snapshot:
    """Overwrite all data tables in `target` with those listed in a manifest, in a single commit.

    `manifest_source` is any dataset that contains the manifest, such as a replica. `store` overrides
    the file location if the files have moved since publishing. Every file is verified first: a
    missing manifest entry, or a corrupt, missing or untracked file, fails the import before anything
    is written. Columns are cast back to their original types; ids and audit timestamps are preserved.
    """
    spark = target.spark
    if MANIFEST_FILES not in manifest_source:
        raise MissingTableError("No table has been published")

    def read_manifest_table(name: str) -> DataFrame:
        df = manifest_source[name].filter(f"table_name IN ({literals(TABLES_BY_NAME)})")
        location_expr = (
            store and f"concat({literal(Folder(spark, store).uri)}, '/', object_key)"
        )
        return df.withColumn("location", expr(location_expr)) if location_expr else df

    entries = {
        entry.table_name: entry
        for entry in read_manifest_table(MANIFEST.name).collect()
    }
    if missing_tables := [name for name in TABLES_BY_NAME if name not in entries]:
        raise MissingTableError(
            f"The manifest has no entry for {', '.join(missing_tables)}"
        )
    if failures := count_by_status(
        verify_files(read_manifest_table(MANIFEST_FILES)).filter("NOT ok")
    ):
        raise VerificationError(f"Published files are damaged: {failures}")

    with target.transaction() as transaction, concurrent_jobs(spark) as submit:

        def restore_table(table: Table, entry: Row) -> None:
            df = from_export_types(spark.read.parquet(entry.location), table)
            overwrite_table(transaction, table, df, entry.row_count)
            if (stored_count := transaction[table.name].count()) != entry.row_count:
                raise VerificationError(
                    f"{table.name} has {stored_count} rows, not {entry.row_count}"
                )
            log.info("Imported %s, %d rows", table.name, stored_count)

        transaction.notes.pop(PROGRESS_KEY, None)
        if MANIFEST.name not in transaction:
            transaction.clear(MANIFEST.name, MANIFEST.ddl)
        for table in DATA_TABLES:
            submit(restore_table, table, entries[table.name])
    return target.snapshot()


def count_import_losses(loaded: Tables, imported: Snapshot) -> DataFrame:
    """Return the result of `count_round_trip_losses` for each data table."""

    def count_table_losses(table: Table) -> tuple:
        losses_df = count_round_trip_losses(
            loaded[table.name], imported[table.name], table.row_id
        )
        return table.name, *losses_df.first()

    spark = imported.warehouse.spark
    with tuned(spark), concurrent_jobs(spark) as submit:
        futures = [submit(count_table_losses, table) for table in DATA_TABLES]
    return create_literal_df(
        spark,
        [future.result() for future in futures],
        f"table_name string, {_LOSSES_DDL}",
    )
