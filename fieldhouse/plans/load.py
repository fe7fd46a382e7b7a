"""Load tables from the feeds into a warehouse and reconcile input and output row counts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from fieldhouse.audits.drift import DRIFT_SECTIONS, unknown_keys
from fieldhouse.audits.schema_gate import Columns, enforce_schema_gate
from fieldhouse.errors import RejectedInputError, VerificationError
from fieldhouse.functions.dates import utc_now
from fieldhouse.model.spec import Table
from fieldhouse.model.tables import (
    METADATA_TABLES,
    DATA_TABLES,
    KEY_DRIFT,
    LOAD_REPORT,
    MANIFEST,
    QUARANTINE,
)
from fieldhouse.operators.conflicts import DISPLACED, LOSERS, resolve_conflicts_by_group
from fieldhouse.operators.conform import IS_VALID
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.operators.integrity import flag_orphans
from fieldhouse.operators.merge import with_audit_times
from fieldhouse.plans import quarantine
from fieldhouse.plans.changes import choose_layout
from fieldhouse.plans.derive import Derivation, get_load_order_columns
from fieldhouse.session import (
    concurrent_jobs,
    use_priority_pool,
    observed,
    tuned,
    materialize_to_files,
)
from fieldhouse.sources.feeds import Feeds
from fieldhouse.sources.layout import POSITION_COLUMN, Layout
from fieldhouse.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

# Key of the commit note that tracks the refresh progress of the stored tables.
PROGRESS_KEY = "refresh"
# Possible outcomes of an input row, and the aggregate that counts each in a load's output files.
_OUTCOME_AGGREGATES = {
    "bad": "count_if(reason = 'bad')",
    "superseded": f"sum({LOSERS}) + count_if({DISPLACED})",
    "orphaned": "count_if(reason = 'orphan')",
    "stored": f"count_if(reason IS NULL AND NOT {DISPLACED})",
}
# Each bucket's task writes one file per season and one for rejected rows. Above this writer
# limit, Spark falls back to sorting by partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class LoadOptions:
    """Settings for a single load.

    `season` is written to player facts and `run_time` to audit columns. A `strict` load fails on
    any unreadable document or invalid row. `targets` overrides the declared columns with those of
    the target tables, such as tables in a database. `notes` are stored as commit metadata.
    """

    season: int = field(default_factory=lambda: utc_now().year)
    run_time: datetime = field(default_factory=utc_now)
    strict: bool = False
    targets: Columns = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def load_dataset(feeds: Feeds, warehouse: Warehouse, options: LoadOptions) -> Snapshot:
    """Rebuild all data tables without orphans and truncate the manifest, in one commit.

    The commit also includes the quarantine, the unknown document keys and `load_report`, which
    breaks down each table's input rows into bad, superseded, orphaned and stored. Each count is
    measured independently, and nothing is committed unless they reconcile.
    """
    derivation = Derivation(feeds, DATA_TABLES, options.season, DRIFT_SECTIONS)
    with derivation.parsed_once(DATA_TABLES):
        validate_feeds(feeds, derivation, warehouse, options)
        with warehouse.transaction() as transaction:
            reset_tables(transaction)
            input_observations = {table: Observation() for table in DATA_TABLES}
            with concurrent_jobs(warehouse.spark) as submit:
                write_future = submit(
                    _write_tables, transaction, derivation, options, input_observations
                )
                submit(_report_schema_drift, transaction, derivation)
                for table in DATA_TABLES:
                    submit(derivation.numbers_each_row_once, table)
            report_df = _reconcile_row_counts(
                warehouse, derivation, input_observations, write_future.result()
            )
            transaction.replace(LOAD_REPORT, report_df)
    return warehouse.snapshot()


def load_tables(
    feeds: Feeds, warehouse: Warehouse, tables: Sequence[Table], options: LoadOptions
) -> Snapshot:
    """Overwrite a subset of tables in one commit. Foreign keys are not enforced.

    Surrogate ids change with the feed, so a stored table that shares them is reloaded as well.
    """
    tables = _include_linked_tables(tables, warehouse.snapshot())
    with Derivation(feeds, tables, options.season).parsed_once(tables) as derivation:
        validate_feeds(feeds, derivation, warehouse, options)
        with warehouse.transaction() as transaction:
            _write_tables(transaction, derivation, options)
    return warehouse.snapshot()


def quarantine_invalid_records(
    feeds: Feeds, warehouse: Warehouse, season: int
) -> DataFrame:
    """Write and return a full load's initial quarantine without loading any data tables."""
    with Derivation(feeds, DATA_TABLES, season).parsed_once() as derivation:
        return _write_quarantine(derivation, warehouse)


def reset_tables(transaction: Transaction) -> None:
    """Reset the data tables and manifest to empty, typed tables and drop the load metadata."""
    for table in (*DATA_TABLES, MANIFEST):
        transaction.clear(table.name, table.ddl)
    for name in METADATA_TABLES:
        transaction.forget(name)
    transaction.notes.pop(PROGRESS_KEY, None)


def validate_feeds(
    feeds: Feeds, derivation: Derivation, warehouse: Warehouse, options: LoadOptions
) -> None:
    """Validate the feed schemas and, in strict mode, fail on invalid input after quarantining it."""
    declared_columns = {table.name: table.stored_columns for table in derivation.tables}
    enforce_schema_gate(
        feeds, derivation.offered_columns(), {**declared_columns, **options.targets}
    )
    if options.strict and (
        rejected_count := _write_quarantine(derivation, warehouse).count()
    ):
        raise RejectedInputError(
            f"{rejected_count} documents and rows were rejected; see {QUARANTINE}"
        )


def _include_linked_tables(tables: Sequence[Table], stored: Snapshot) -> list[Table]:
    linked_pairs = [
        {child, link.parent} for child in DATA_TABLES for link in child.surrogate_links
    ]
    linked_tables = {
        table for pair in linked_pairs if pair & set(tables) for table in pair
    }
    populated_tables = {table for table in linked_tables if stored.parts(table.name)}
    return [
        table for table in DATA_TABLES if table in tables or table in populated_tables
    ]


def _write_quarantine(derivation: Derivation, warehouse: Warehouse) -> DataFrame:
    with warehouse.transaction() as transaction:
        transaction.replace(
            QUARANTINE,
            quarantine.build_quarantine_entries(derivation).hint("rebalance"),
        )
    return transaction[QUARANTINE]


def _write_tables(
    transaction: Transaction,
    derivation: Derivation,
    options: LoadOptions,
    offered: Mapping[Table, Observation] | None = None,
) -> list[str]:
    """Write the tables concurrently and return the output folders.

    A full load records input row counts in `offered` and drops orphans, so each table waits for
    its parent tables to be written.
    """
    spark = transaction.warehouse.spark
    surrogate_parents = {
        link.parent for table in derivation.tables for link in table.surrogate_links
    }
    foreign_key_parents = {
        link.parent for table in derivation.tables for link in table.foreign_keys
    }
    dedup_futures: dict[Table, Future] = {}
    write_futures: dict[Table, Future] = {}

    def run_with_parent_priority[T](step: Callable[[Table], T], table: Table) -> T:
        if table in foreign_key_parents:
            use_priority_pool(spark)
        return step(table)

    def get_layout(table: Table) -> Layout:
        return choose_layout(spark, table, derivation.expected_rows(table))

    def deduplicate(table: Table) -> DataFrame | None:
        """Return the deduplicated rows, or None if it is better to deduplicate within buckets.

        Rows whose ids are needed before the write are materialized to avoid shredding them twice.
        """
        for link in table.surrogate_links:
            if link.parent in dedup_futures:
                derivation.use_ids(
                    link.parent, dedup_futures[link.parent].result().filter(IS_VALID)
                )
        if not offered:
            df = derivation.with_ids(derivation.resolved(table), table)
        elif table not in surrogate_parents and _can_use_single_shuffle(
            derivation, table, get_layout(table)
        ):
            return None
        else:
            df = derivation.tallied(table, offered[table])
        return materialize_to_files(df) if table in surrogate_parents else df

    def write_table(table: Table) -> list[str]:
        layout = get_layout(table)
        df = dedup_futures[table].result()
        use_single_shuffle = df is None
        if offered:
            for link in table.foreign_keys:
                write_futures[link.parent].result()
        if use_single_shuffle:
            df = _validate_and_deduplicate_in_buckets(
                transaction, derivation, table, layout, offered[table]
            )
        elif offered:
            has_multiple_foreign_keys = len(table.foreign_keys) > 1
            missing_parents = (
                derivation.missing_parents(table, transaction)
                if has_multiple_foreign_keys
                else None
            )
            df = flag_orphans(df, table, transaction, missing_parents)
        folders = quarantine.write_with_quarantine(
            transaction,
            table.name,
            with_audit_times(df, table, options.run_time),
            table.stored_columns,
            reason=quarantine.REJECTION_REASON_SQL,
            record=quarantine.serialize_record_sql(table.columns),
            layout=layout,
            gathered=use_single_shuffle,
        )
        log.info("Wrote %s", table.name)
        return folders

    transaction.notes.update(options.notes)
    with tuned(spark, _CONCURRENT_WRITERS_CONF), concurrent_jobs(spark) as submit:
        for feed, documents_df in derivation.documents.items():
            unreadable_df = quarantine.build_unreadable_entries(
                feed, documents_df
            ).hint("rebalance")
            submit(transaction.append, QUARANTINE, unreadable_df, feed)
        for table in derivation.tables:
            dedup_futures[table] = submit(run_with_parent_priority, deduplicate, table)
            write_futures[table] = submit(run_with_parent_priority, write_table, table)
    return [folder for future in write_futures.values() for folder in future.result()]


def _can_use_single_shuffle(
    derivation: Derivation, table: Table, layout: Layout
) -> bool:
    """Check whether one task per bucket sees all duplicates and balances the load across cores.

    Skewed keys rule this out; their rows must be pre-aggregated before the shuffle.
    """
    if table.also_unique or layout.bucket_count == 1:
        return False
    keys_df = derivation.named_ids(table)
    parallelism = keys_df.sparkSession.sparkContext.defaultParallelism
    return layout.bucket_count >= parallelism and layout.fills_evenly(keys_df)


def _validate_and_deduplicate_in_buckets(
    parents: Snapshot,
    derivation: Derivation,
    table: Table,
    layout: Layout,
    offered: Observation,
) -> DataFrame:
    """Flag orphans, deduplicate and count duplicates using one shuffle into buckets and one sort.

    Orphans are flagged first but still take part in deduplication, so that dropping one does not
    restore a row it superseded.
    """
    df = derivation.contenders(table, offered)
    if table.foreign_keys:
        df = flag_orphans(
            df, table, parents, derivation.missing_parents(table, parents)
        )
    is_bad_sql = f"({quarantine.REJECTION_REASON_SQL}) <=> 'bad'"
    order_columns = get_load_order_columns(table)
    bucket_spec = layout.bucket_number, layout.bucket_count
    return resolve_conflicts_by_group(
        df,
        table,
        order_columns,
        is_bad_sql,
        *bucket_spec,
        {POSITION_COLUMN: layout.position},
    )


def _report_schema_drift(transaction: Transaction, derivation: Derivation) -> None:
    documents_by_feed = {feed: derivation.documents[feed] for feed in DRIFT_SECTIONS}
    transaction.replace(KEY_DRIFT, unknown_keys(documents_by_feed))
    for level, file_count in sorted(
        transaction[KEY_DRIFT].groupBy("level").count().collect()
    ):
        log.warning(
            "%d files have unknown %s keys; see table %s", file_count, level, KEY_DRIFT
        )


def _reconcile_row_counts(
    warehouse: Warehouse,
    derivation: Derivation,
    offered: Mapping[Table, Observation],
    folders: Sequence[str],
) -> DataFrame:
    """Reconcile each table's input row count with the outcome counts read from the output files.

    Spark double-counts rows when it retries a stage, so on a mismatch the input is recounted in a
    separate job. If the totals still differ, rows were lost or duplicated.
    """
    output_df = warehouse.spark.read.schema(quarantine.OUTCOME_DDL).parquet(*folders)
    counts_df = output_df.groupBy("table_name").agg(
        *map(expr, _OUTCOME_AGGREGATES.values())
    )
    counts_by_table = {name: counts for name, *counts in counts_df.collect()}

    def reconcile_table(table: Table) -> tuple:
        counts = counts_by_table.get(table.name, [0] * len(_OUTCOME_AGGREGATES))
        input_count = observed(offered[table]).get("rows")
        if input_count != sum(counts) or not derivation.numbers_each_row_once(table):
            input_count = derivation.offered(table).count()
        if input_count != sum(counts):
            counts_by_outcome = dict(zip(_OUTCOME_AGGREGATES, counts, strict=True))
            raise VerificationError(
                f"{table.name} was offered {input_count} rows but has {counts_by_outcome}"
            )
        return table.name, input_count, *counts

    with concurrent_jobs(warehouse.spark) as submit:
        futures = [submit(reconcile_table, table) for table in DATA_TABLES]
    counts_ddl = ", ".join(
        f"{name} bigint" for name in ("offered", *_OUTCOME_AGGREGATES)
    )
    report_rows = [future.result() for future in futures]
    return create_literal_df(
        warehouse.spark, report_rows, f"table_name string, {counts_ddl}"
    ).coalesce(1)
