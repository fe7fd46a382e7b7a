"""Incrementally update one stored table from a feed, without a full reload or foreign key checks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.errors import ConfigurationError
from fieldhouse.model.spec import SEASON_COLUMN, Table
from fieldhouse.model.tables import DATA_TABLES
from fieldhouse.operators import merge
from fieldhouse.operators.conform import (
    IS_VALID,
    VIOLATIONS,
    build_check,
    violations_array_sql,
)
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.operators.joins import lookup, bloom_prefilter
from fieldhouse.plans import quarantine
from fieldhouse.plans.changes import (
    apply_changes,
    replace_parts,
    overwrite_table,
    maintain_buckets,
)
from fieldhouse.plans.derive import Derivation
from fieldhouse.plans.load import LoadOptions, validate_feeds
from fieldhouse.session import concurrent_jobs, materialize_to_files
from fieldhouse.shredding.documents import LINEAGE_COLUMNS, LOAD_ORDER_COLUMNS
from fieldhouse.sources.feeds import Feeds
from fieldhouse.sources.warehouse import Transaction, Warehouse


def insert_new_rows(
    feeds: Feeds, warehouse: Warehouse, table: Table, options: LoadOptions
) -> None:
    """Append rows with no unique key conflicts as new files; see also `maintain_buckets`.

    Rows rejected because their secondary unique key belongs to another row are quarantined
    with the reason `conflict`.
    """
    with _merge_transaction(feeds, warehouse, table, options) as (
        transaction,
        derivation,
    ):
        target_df = transaction[table.name]
        source_df = derivation.checked(table).filter(IS_VALID)
        inserts_df = merge.filter_insertable_rows(
            read_conflict_candidates(transaction, table, source_df),
            source_df,
            table,
            LOAD_ORDER_COLUMNS,
        )
        inserts_df = merge.assign_surrogate_ids(
            inserts_df, target_df, table, LOAD_ORDER_COLUMNS
        )
        inserts_df = merge.with_audit_times(inserts_df, table, options.run_time)
        apply_changes(transaction, table.name, None, inserts_df)
        maintain_buckets(transaction, table)
        if table.also_unique:
            flagged_df = _flag_secondary_key_conflicts(
                source_df, transaction[table.name], table
            )
            quarantine_df = quarantine.build_rejected_entries(
                table, flagged_df, "conflict"
            )
            quarantine.add_entries(transaction, quarantine_df)


def upsert_rows(
    feeds: Feeds, warehouse: Warehouse, table: Table, options: LoadOptions
) -> DataFrame:
    """Upsert the feed's rows into the table and return the upserted keys.

    Existing rows keep their ids and audit timestamps. A row whose secondary unique key belongs to
    another stored row is quarantined with the reason `conflict`. Only buckets with updated rows
    are rewritten, unless `maintain_buckets` needs to rewrite others.
    """
    with _merge_transaction(feeds, warehouse, table, options) as (
        transaction,
        derivation,
    ):
        target_df = transaction[table.name]
        source_df = materialize_to_files(derivation.resolved(table).filter(IS_VALID))
        if table.also_unique:
            source_df = _flag_secondary_key_conflicts(source_df, target_df, table)
            quarantine.add_entries(
                transaction,
                quarantine.build_rejected_entries(table, source_df, "conflict"),
            )
        source_df = source_df.filter(IS_VALID).drop(*LINEAGE_COLUMNS, VIOLATIONS)
        existing_ids_df = _materialize_existing_ids(transaction, table, source_df)
        merged_df = merge.with_ids_and_audit_columns(
            source_df, existing_ids_df, target_df, table, options.run_time
        )
        apply_changes(transaction, table.name, existing_ids_df, merged_df, table.key)
        maintain_buckets(transaction, table)
    return source_df.select(*table.key)


def read_conflict_candidates(
    transaction: Transaction, table: Table, source_df: DataFrame
) -> DataFrame:
    """Return the stored rows that may conflict with `source_df`.

    A secondary unique key can be in any bucket, so it requires reading the whole table.
    """
    return (
        transaction[table.name]
        if table.also_unique
        else transaction.near(table.name, source_df)
    )


def partition_by_season(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Overwrite the table's history with `df`, partitioned by season."""
    with warehouse.transaction() as transaction:
        overwrite_table(transaction, table, df)


def refresh_season(
    feeds: Feeds, warehouse: Warehouse, table: Table, options: LoadOptions
) -> None:
    """Overwrite one season partition with the feed's rows. Other seasons' files are untouched.

    Keys already in the season keep their ids and audit timestamps. An unpartitioned table is
    partitioned by season first.
    """
    if SEASON_COLUMN not in table.key:
        raise ConfigurationError(f"{table.name} does not keep its rows by season")
    with _merge_transaction(feeds, warehouse, table, options) as (
        transaction,
        derivation,
    ):
        if not transaction.layout(table.name).partition_column:
            overwrite_table(transaction, table, transaction[table.name])
        source_df = materialize_to_files(derivation.kept(table))
        existing_ids_df = _materialize_existing_ids(transaction, table, source_df)
        merged_df = merge.with_ids_and_audit_columns(
            source_df, existing_ids_df, transaction[table.name], table, options.run_time
        )
        season_df = create_literal_df(
            warehouse.spark, [(options.season,)], f"{SEASON_COLUMN} int"
        )
        replace_parts(
            transaction,
            table.name,
            transaction.locate(table.name, season_df).parts,
            merged_df,
        )
        _delete_orphaned_children(transaction, table)


@contextmanager
def _merge_transaction(
    feeds: Feeds, warehouse: Warehouse, table: Table, options: LoadOptions
) -> Iterator[tuple[Transaction, Derivation]]:
    """Commit the caller's changes and the feed's quarantine entries in one transaction."""
    surrogate_columns = {link.column for link in table.surrogate_links}
    if any(
        name in surrogate_columns or not table.field(name).required
        for name in table.key
    ):
        raise ConfigurationError(
            f"{table.name} has no stable key and can only be loaded whole"
        )
    with Derivation(feeds, [table], options.season).parsed_once() as derivation:
        validate_feeds(feeds, derivation, warehouse, options)
        with warehouse.transaction() as transaction, concurrent_jobs(
            warehouse.spark
        ) as submit:
            submit(
                quarantine.add_entries,
                transaction,
                quarantine.build_quarantine_entries(derivation),
            )
            yield transaction, derivation


def _materialize_existing_ids(
    transaction: Transaction, table: Table, source_df: DataFrame
) -> DataFrame:
    return materialize_to_files(
        merge.lookup_existing_ids(
            transaction.near(table.name, source_df), source_df, table
        )
    )


def _flag_secondary_key_conflicts(
    source_df: DataFrame, target_df: DataFrame, table: Table
) -> DataFrame:
    """Set a violation on each row whose secondary unique key belongs to another stored row."""
    [primary_key], secondary_key = table.key, table.also_unique
    existing_keys_df = bloom_prefilter(
        target_df.selectExpr(secondary_key, f"{primary_key} AS _holder"),
        source_df,
        [secondary_key],
    )
    violations_sql = violations_array_sql(
        [
            build_check(
                secondary_key, "held_by", "_holder", when=f"{primary_key} <> _holder"
            )
        ]
    )
    flagged_df = lookup(source_df, existing_keys_df, secondary_key, "left").withColumn(
        VIOLATIONS, expr(violations_sql)
    )
    return flagged_df.drop("_holder")


def _delete_orphaned_children(transaction: Transaction, parent: Table) -> None:
    """Delete child rows that reference a removed surrogate id, before the id is reused."""
    for child in DATA_TABLES:
        for link in child.surrogate_links:
            if link.parent is parent and transaction.parts(child.name):
                parent_ids_df = (
                    transaction[parent.name].select(parent.row_id).toDF(link.column)
                )
                child_df = transaction[child.name].select(*child.key, *child.found_by)
                orphans_df = materialize_to_files(
                    lookup(child_df, parent_ids_df, link.column, "left_anti")
                )
                apply_changes(transaction, child.name, orphans_df, None, child.key)
