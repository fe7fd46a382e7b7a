"""Merge source rows into a target table and populate its generated columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fieldhouse.functions.dates import timestamp_literal
from fieldhouse.functions.sql import quoted
from fieldhouse.model.spec import SURROGATE_ID, Table
from fieldhouse.operators.conflicts import resolve_conflicts
from fieldhouse.operators.joins import lookup, bloom_prefilter
from fieldhouse.operators.sequence import with_global_row_number


def with_audit_times(rows: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Add the table's audit columns, all set to `run_time`."""
    audit_exprs = (
        f"{timestamp_literal(run_time)} AS {name}" for name in table.audit_columns
    )
    return rows.selectExpr("*", *audit_exprs)


def select_stored_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's stored columns in schema order."""
    return rows.selectExpr(*map(quoted, table.stored_columns))


def filter_insertable_rows(
    target_df: DataFrame, source_df: DataFrame, table: Table, arrival: Sequence[str]
) -> DataFrame:
    """Return the source rows that conflict with neither a target row nor an earlier insert.

    Target keys are prefiltered with a Bloom filter of the source keys to reduce the shuffle.
    """
    unmatched_df = source_df
    for key in table.unique_keys:
        unmatched_df = lookup(
            unmatched_df,
            bloom_prefilter(target_df.select(*key), source_df, key),
            key,
            "left_anti",
        )
    return resolve_conflicts(unmatched_df, table, arrival)


def lookup_existing_ids(
    target_df: DataFrame, source_df: DataFrame, table: Table
) -> DataFrame:
    """Return the key, bucket keys, id and audit times of target rows that match a source key."""
    payload_columns = set(table.columns) - {*table.key, *table.bucket_keys}
    candidates_df = bloom_prefilter(
        target_df.drop(*payload_columns), source_df, table.key
    )
    return candidates_df.join(
        source_df.select(*table.key).distinct(), list(table.key), "left_semi"
    )


def get_max_id(target_df: DataFrame) -> int:
    """Return the largest surrogate id in use, or 0 if there is no positive id."""
    return max(target_df.agg(F.max(SURROGATE_ID)).first()[0] or 0, 0)


def assign_surrogate_ids(
    rows: DataFrame, target_df: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    """Assign sequential surrogate ids in the given order, starting after the target's maximum."""
    if not table.surrogate_id:
        return rows
    numbered_df = with_global_row_number(rows, order_by, SURROGATE_ID)
    return numbered_df.withColumn(
        SURROGATE_ID, expr(f"{SURROGATE_ID} + {get_max_id(target_df)}")
    )


def with_ids_and_audit_columns(
    source_df: DataFrame,
    existing_ids_df: DataFrame,
    target_df: DataFrame,
    table: Table,
    run_time: datetime,
) -> DataFrame:
    """Add surrogate ids and audit times to `source_df`, which must have one row per key.

    Keys in `existing_ids_df` keep their id and audit times. New keys get `run_time` and the next
    id after the maximum in `target_df`. Only the keys are sorted to assign ids, never the payload.
    """
    key = list(table.key)
    new_keys_df = source_df.select(*key).join(existing_ids_df, key, "left_anti")
    new_keys_df = with_audit_times(
        assign_surrogate_ids(new_keys_df, target_df, table, key), table, run_time
    )
    all_ids_df = existing_ids_df.select(*new_keys_df.columns).union(new_keys_df)
    return select_stored_columns(source_df.join(all_ids_df, key), table)
