"""Incrementally merge new deliveries into all loaded tables, preserving ids and foreign keys."""

from __future__ import annotations

import logging
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from fieldhouse.model.spec import SURROGATE_ID, Table
from fieldhouse.model.tables import DATA_TABLES, MERGE_REPORT
from fieldhouse.operators import merge
from fieldhouse.operators.conflicts import resolve_conflicts
from fieldhouse.operators.conform import IS_INVALID, IS_VALID
from fieldhouse.operators.digests import checksum
from fieldhouse.operators.frames import create_literal_df, union_all
from fieldhouse.operators.integrity import flag_orphans
from fieldhouse.operators.joins import bloom_prefilter
from fieldhouse.plans import quarantine
from fieldhouse.plans.changes import apply_changes, maintain_buckets
from fieldhouse.plans.derive import Derivation, get_load_order_columns
from fieldhouse.plans.incremental import read_conflict_candidates
from fieldhouse.plans.load import LoadOptions, validate_feeds
from fieldhouse.session import concurrent_jobs, materialize_to_files
from fieldhouse.shredding import SHREDDERS
from fieldhouse.shredding.documents import LOAD_ORDER_COLUMNS
from fieldhouse.sources.feeds import Feeds
from fieldhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Commit metadata key for the last merge's delivery checksum, options and commit version.
_MERGED_DELIVERIES_KEY = "merged_deliveries"
_REPORT_COUNT_COLUMNS = (
    "rows_before offered bad superseded orphaned updated inserted rows_after".split()
)


def merge_deliveries(
    feeds: Feeds, warehouse: Warehouse, options: LoadOptions
) -> DataFrame:
    """Merge the feeds into all data tables in one commit and return row counts by outcome.

    Existing rows take precedence on key conflicts, except in last-write-wins tables, where they are
    updated but keep their ids and audit timestamps. Foreign keys may reference existing or new
    rows. Rejected rows are added to the quarantine. Only buckets with updated rows are rewritten,
    unless `maintain_buckets` rebuckets or compacts. Repeating a merge is a no-op that returns the
    previous report, provided the options are the same and nothing has been committed since.
    """
    feed_names = sorted({SHREDDERS[table].feed for table in DATA_TABLES})
    checksums = str(union_all(checksum(feeds[name]) for name in feed_names).collect())
    snapshot = warehouse.snapshot()
    request = {
        "deliveries": checksums,
        "season": options.season,
        "strict": options.strict,
    }
    request["targets"] = {
        name: list(columns) for name, columns in options.targets.items()
    }
    if snapshot.notes.get(_MERGED_DELIVERIES_KEY) == request | {
        "version": snapshot.version
    }:
        log.info("These deliveries have been merged already")
        return snapshot[MERGE_REPORT]

    with Derivation(feeds, DATA_TABLES, options.season).parsed_once(
        DATA_TABLES
    ) as derivation:
        validate_feeds(feeds, derivation, warehouse, options)
        with warehouse.transaction() as transaction:
            futures: dict[Table, Future] = {}

            def merge_after_parents(table: Table) -> tuple[list, DataFrame]:
                for fk in table.foreign_keys:
                    futures[fk.parent].result()
                return _merge_table(transaction, derivation, table, options)

            with concurrent_jobs(warehouse.spark) as submit:
                for table in DATA_TABLES:
                    futures[table] = submit(merge_after_parents, table)
            report_rows, rejected_dfs = zip(
                *(future.result() for future in futures.values()), strict=True
            )
            unreadable_dfs = [
                quarantine.build_unreadable_entries(*item)
                for item in derivation.documents.items()
            ]
            quarantine.add_entries(
                transaction, union_all([*unreadable_dfs, *rejected_dfs])
            )
            schema = ", ".join(
                [
                    "table_name string",
                    *(f"{name} bigint" for name in _REPORT_COUNT_COLUMNS),
                ]
            )
            transaction.replace(
                MERGE_REPORT, create_literal_df(warehouse.spark, report_rows, schema)
            )
            transaction.notes[_MERGED_DELIVERIES_KEY] = request | {
                "version": transaction.version
            }
    return transaction[MERGE_REPORT]


def _merge_table(
    transaction: Transaction, derivation: Derivation, table: Table, options: LoadOptions
) -> tuple[list, DataFrame]:
    """Merge a table whose parents are already merged; return its report row and rejected rows.

    Ids are assigned before deduplication, unless the feed has null or duplicate delivery ids.
    """
    preassign_ids = derivation.numbers_each_row_once(table)
    source_df = materialize_to_files(
        derivation.contenders(table) if preassign_ids else derivation.checked(table)
    )
    target_df = transaction[table.name]
    order_by = get_load_order_columns(table) if preassign_ids else LOAD_ORDER_COLUMNS
    valid_df = source_df.filter(IS_VALID)
    candidates_df = read_conflict_candidates(transaction, table, source_df)
    likely_matches_df = bloom_prefilter(candidates_df, source_df, table.key)
    if table.last_wins:
        deduped_df = resolve_conflicts(valid_df, table, order_by)
    else:
        deduped_df = merge.filter_insertable_rows(
            candidates_df, valid_df, table, order_by
        )
    deduped_df = deduped_df if preassign_ids else derivation.with_ids(deduped_df, table)
    deduped_df = merge.with_audit_times(deduped_df, table, options.run_time)
    deduped_df = _reconcile_ids(deduped_df, likely_matches_df, target_df, table)
    keys_df = valid_df if len(table.foreign_keys) > 1 else None
    flagged_df = materialize_to_files(
        flag_orphans(
            deduped_df,
            table,
            _read_referenced_parents(transaction, table, valid_df),
            keys_df,
        )
    )
    if table.surrogate_id:
        derivation.use_ids(
            table,
            likely_matches_df.unionByName(
                merge.select_stored_columns(flagged_df, table)
            ),
        )

    incoming, invalid = source_df.selectExpr(
        "count(*)", f"count_if({IS_INVALID})"
    ).first()
    orphaned, updated, inserted = flagged_df.selectExpr(
        f"count_if({IS_INVALID})",
        f"count_if({IS_VALID} AND was_stored)",
        f"count_if({IS_VALID} AND NOT was_stored)",
    ).first()
    if updated or inserted:
        upserts_df = flagged_df.filter(IS_VALID)
        updates_df = upserts_df.filter("was_stored") if updated else None
        apply_changes(transaction, table.name, updates_df, upserts_df, table.key)
    rows_after = (
        maintain_buckets(transaction, table)
        if inserted
        else transaction[table.name].count()
    )

    superseded = incoming - invalid - orphaned - updated - inserted
    counts = [
        target_df.count(),
        incoming,
        invalid,
        superseded,
        orphaned,
        updated,
        inserted,
    ]
    orphans_df = quarantine.build_rejected_entries(table, flagged_df, "orphan")
    report_row = [table.name, *counts, rows_after]
    return report_row, quarantine.build_rejected_entries(table, source_df).union(
        orphans_df
    )


def _read_referenced_parents(
    transaction: Transaction, table: Table, df: DataFrame
) -> dict[str, DataFrame]:
    """Read each parent table, Bloom-filtered to the rows `df` references plus any false positives."""
    parents = {}
    for parent in {fk.parent for fk in table.foreign_keys}:
        fk_columns = [fk.column for fk in table.foreign_keys if fk.parent is parent]
        ids_df = df.select(explode(array(*fk_columns)).alias(parent.row_id))
        parents[parent.name] = bloom_prefilter(
            transaction[parent.name], ids_df, [parent.row_id]
        )
    return parents


def _reconcile_ids(
    df: DataFrame, likely_matches_df: DataFrame, target_df: DataFrame, table: Table
) -> DataFrame:
    """Offset new ids by the maximum existing id; `was_stored` rows keep their id and audit times."""
    if table.surrogate_id:
        max_id = merge.get_max_id(target_df)
        df = df.withColumn(SURROGATE_ID, col(SURROGATE_ID) + max_id)
    if not table.last_wins:
        return df.withColumn("was_stored", lit(False))
    preserved_columns = [
        name for name in table.stored_columns if name not in table.columns
    ]
    existing_df = likely_matches_df.select(
        *table.key, struct(*preserved_columns).alias("earlier")
    )
    return (
        df.join(existing_df, list(table.key), "left")
        .withColumns(
            {
                name: expr(f"nvl2(earlier, earlier.{name}, {name})")
                for name in preserved_columns
            }
        )
        .withColumn("was_stored", col("earlier").isNotNull())
        .drop("earlier")
    )
