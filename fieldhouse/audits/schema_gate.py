"""Validate target schemas against the columns a load requires, before anything is written."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fieldhouse.errors import SchemaMismatchError
from fieldhouse.functions.sql import array_of, literal, literals, struct_of
from fieldhouse.model.spec import AUDIT_COLUMNS, SURROGATE_ID
from fieldhouse.model.tables import BATTING, PITCHING, PLAYERS
from fieldhouse.shredding.documents import Section, parse_readable_documents
from fieldhouse.sources.feeds import PLAYER_FEED, Feeds

Columns = Mapping[str, Sequence[str]]

_CURRENT_STATS = Section(
    {"stats": {"espn": {"current_season": "map<string,double>"}}},
    {"stat_keys": "map_keys(parsed.stats.espn.current_season)"},
)
# A load uses a player table if any document matches that table's predicate.
_TABLE_USAGE_CONDITIONS = {
    PLAYERS: "startswith(file_name, 'hitters')",
    BATTING: "startswith(file_name, 'hitters') AND arrays_overlap(stat_keys, array('AB', 'AVG'))",
    PITCHING: "startswith(file_name, 'pitchers') AND arrays_overlap(stat_keys, array('IP', 'ERA'))",
}


class ColumnDiff(NamedTuple):
    """Sorted lists of a target table's missing and unused columns."""

    missing: list[str]
    unused: list[str]


def diff_columns(
    required_columns: Iterable[str], target_columns: Iterable[str]
) -> ColumnDiff:
    """Compare column names case-sensitively. Generated columns are never reported as unused."""
    required_columns = set(required_columns)
    target_columns = set(target_columns)
    generated_columns = {SURROGATE_ID, *AUDIT_COLUMNS}
    return ColumnDiff(
        sorted(required_columns - target_columns),
        sorted(target_columns - required_columns - generated_columns),
    )


def schema_gate(player_feed: DataFrame, target_schemas: Columns) -> DataFrame:
    """Return the column mismatches and pass/fail status of each player table in `target_schemas`.

    A table with missing columns still passes if no document in the feed uses it.
    """
    result_structs = []
    for table, usage_condition in _TABLE_USAGE_CONDITIONS.items():
        if table.name in target_schemas:
            diff = diff_columns(table.columns, target_schemas[table.name])
            result_fields = {
                "table_name": literal(table.name),
                "trigger_docs": f"count_if({usage_condition})",
                "missing_columns": f"CAST(array({literals(diff.missing)}) AS array<string>)",
                "unused_columns": f"CAST(array({literals(diff.unused)}) AS array<string>)",
            }
            result_structs.append(struct_of(result_fields))
    return (
        parse_readable_documents(player_feed, _CURRENT_STATS)
        .selectExpr(f"{array_of(result_structs)} AS verdicts")
        .selectExpr("inline(verdicts)")
        .selectExpr("*", "trigger_docs = 0 OR size(missing_columns) = 0 AS passed")
    )


def enforce_schema_gate(
    feeds: Feeds, required_schemas: Columns, target_schemas: Columns
) -> None:
    """Raise a single `SchemaMismatchError` listing every table that fails schema validation.

    The player feed is read only if a player table is missing columns.
    """
    missing_by_table = {
        name: diff_columns(required_schemas[name], target_schemas.get(name, ())).missing
        for name in required_schemas
    }
    failures = {name: columns for name, columns in missing_by_table.items() if columns}
    failed_player_tables = {
        table.name: () for table in _TABLE_USAGE_CONDITIONS if table.name in failures
    }
    if failed_player_tables:
        for unused_table in (
            schema_gate(feeds[PLAYER_FEED], failed_player_tables)
            .filter("passed")
            .collect()
        ):
            del failures[unused_table.table_name]
    if failures:
        details = "; ".join(
            f"{name} lacks {', '.join(columns)}" for name, columns in failures.items()
        )
        raise SchemaMismatchError(details)
