"""Record rejected documents and rows in the quarantine table, with their rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from fieldhouse.functions import json
from fieldhouse.functions.sql import alias_exprs, literal, quoted, row_of
from fieldhouse.model.spec import Table
from fieldhouse.model.tables import QUARANTINE
from fieldhouse.operators.conflicts import DISPLACED, LOSERS
from fieldhouse.operators.conform import (
    IS_INVALID,
    VIOLATIONS,
    VIOLATIONS_TYPE,
    build_check,
)
from fieldhouse.operators.frames import union_all
from fieldhouse.operators.integrity import NO_PARENT
from fieldhouse.plans.derive import Derivation
from fieldhouse.sources.layout import POSITION_COLUMN, Layout
from fieldhouse.sources.warehouse import Transaction

# `record` is the rejected row as JSON, or the text of an unreadable document.
QUARANTINE_DDL = (
    f"table_name string, delivery_id bigint, reason string, {VIOLATIONS} {VIOLATIONS_TYPE},"
    " record string"
)
# Row outcome columns in every file written by `write_with_quarantine`, if conflicts were counted.
OUTCOME_DDL = f"table_name string, reason string, {LOSERS} bigint, {DISPLACED} boolean"
REJECTION_REASON_SQL = f"""CASE
    WHEN get({VIOLATIONS}, 0).rule_name = '{NO_PARENT}' THEN 'orphan'
    WHEN {IS_INVALID} THEN 'bad' END"""


def build_unreadable_entries(feed_name: str, documents_df: DataFrame) -> DataFrame:
    """Build quarantine entries for documents that did not parse as one complete JSON object."""
    return documents_df.filter("NOT readable").selectExpr(
        f"{literal(feed_name)} AS table_name",
        "delivery_id",
        "'unreadable' AS reason",
        f"array({build_check('doc', 'unreadable', 'NULL', when='true').entry}) AS {VIOLATIONS}",
        "unreadable_doc AS record",
    )


def build_rejected_entries(
    table: Table, validated_df: DataFrame, reason: str = "bad"
) -> DataFrame:
    """Build quarantine entries for rows that have violations."""
    return validated_df.filter(IS_INVALID).selectExpr(
        f"{literal(table.name)} AS table_name",
        "delivery_id",
        f"{literal(reason)} AS reason",
        VIOLATIONS,
        f"{serialize_record_sql(table.columns)} AS record",
    )


def build_quarantine_entries(derivation: Derivation) -> DataFrame:
    """Build entries for all unreadable documents and invalid rows, without resolving conflicts."""
    unreadable_dfs = (
        build_unreadable_entries(*item) for item in derivation.documents.items()
    )
    rejected_dfs = (
        build_rejected_entries(table, derivation.checked(table))
        for table in derivation.tables
    )
    return union_all([*unreadable_dfs, *rejected_dfs])


def add_entries(transaction: Transaction, entries: DataFrame) -> None:
    """Append only entries not already in the quarantine, so that reruns are idempotent."""
    if QUARANTINE in transaction:
        entries = entries.exceptAll(transaction[QUARANTINE].select(*entries.columns))
    transaction.append(QUARANTINE, entries.hint("rebalance"))


def serialize_record_sql(columns: Sequence[str]) -> str:
    """Return SQL that serializes a rejected row as JSON for the `record` column."""
    return json.encode(row_of(columns), keep_nulls=False)


def write_with_quarantine(
    transaction: Transaction,
    name: str,
    df: DataFrame,
    columns: Sequence[str],
    reason: str,
    record: str,
    layout: Layout | None = None,
    gathered: bool = False,
) -> list[str]:
    """Overwrite a table with `df`, routing rows with a non-null `reason` to the quarantine.

    Both outputs come from one write, so the rows are neither cached nor computed twice. Rows marked
    `displaced` are excluded from both. For `gathered`, see `Layout.arrange`. Returns the URIs of all
    folders written.
    """
    is_rejected_sql = f"({reason}) IS NOT NULL"
    conflict_columns = [
        column for column in (LOSERS, DISPLACED) if column in df.columns
    ]
    passthrough_columns = [
        *columns,
        "delivery_id",
        *conflict_columns,
        *({POSITION_COLUMN} & set(df.columns)),
    ]
    output_exprs = {column: quoted(column) for column in passthrough_columns} | {
        "table_name": literal(name),
        "reason": reason,
        VIOLATIONS: f"IF({is_rejected_sql}, {VIOLATIONS}, NULL)",
        "record": f"IF({is_rejected_sql}, {record}, NULL)",
    }
    classified_df = df.selectExpr(*alias_exprs(output_exprs))
    displaced_label_sql = (
        f"IF({DISPLACED}, '{DISPLACED}', NULL)" if conflict_columns else "NULL"
    )
    side_output_sql = f"IF(reason IS NULL, {displaced_label_sql}, 'rejected')"
    folders = transaction.write_split(
        name, classified_df, layout or Layout(), side_output_sql, gathered
    )
    table_parts = {
        path: path
        for path in folders
        if not path.endswith(("=rejected", f"={DISPLACED}"))
    }
    schema = StructType([classified_df.schema[column] for column in columns])
    transaction.register(name, schema, table_parts, layout=layout)
    transaction.register(
        QUARANTINE,
        StructType.fromDDL(QUARANTINE_DDL),
        {name: next((path for path in folders if path.endswith("=rejected")), None)},
        keep_others=True,
    )
    return [transaction.warehouse.root.child(path) for path in folders]


def count_violations(quarantine_df: DataFrame) -> DataFrame:
    """Count violations by table, delivery, column and rule."""
    return (
        quarantine_df.selectExpr("table_name", "delivery_id", f"inline({VIOLATIONS})")
        .groupBy("table_name", "delivery_id", "column_name", "rule_name")
        .agg(expr("count(*) AS row_count"))
    )
