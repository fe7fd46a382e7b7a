"""Referential integrity: detect orphaned rows and apply foreign key ON DELETE rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fieldhouse.functions.sql import array_of, literal, struct_of
from fieldhouse.model.spec import ForeignKey, OnDelete, Table
from fieldhouse.operators.conform import (
    IS_INVALID,
    VIOLATIONS,
    build_check,
    violations_array_sql,
)
from fieldhouse.operators.frames import create_literal_df, union_all
from fieldhouse.operators.joins import BROADCAST_IDS, lookup
from fieldhouse.session import materialize_to_files

NO_PARENT = "no_parent"


class MissingParents(NamedTuple):
    """Materialized `ids` that have no parent row; `few` is true if they can be broadcast."""

    ids: DataFrame
    few: bool


def missing_parents(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> MissingParents:
    """Find each (`parent_table`, `value`) that `rows` references but that does not exist."""
    join_keys = ["parent_table", "value"]
    referenced_df = (
        _explode_foreign_keys(rows, table).select(join_keys).dropna().distinct()
    )
    ids = materialize_to_files(
        referenced_df.join(
            _union_parent_keys(parents, table.foreign_keys), join_keys, "left_anti"
        )
    )
    return MissingParents(ids, ids.count() <= BROADCAST_IDS)


def flag_orphans(
    rows: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    offered: DataFrame | MissingParents | None = None,
) -> DataFrame:
    """Add a `no_parent` violation to otherwise valid rows for each unmatched foreign key.

    Joining to each large parent would shuffle full rows once per foreign key. Instead, rows are
    joined only to the unmatched key values, which are materialized first and broadcast if small
    enough. These values come from `offered`, if given: either a superset of `rows` whose keys are
    cheaper to read, or its `missing_parents` result. Without `offered`, a table with a single
    foreign key is joined directly to its parent.
    """
    if not table.foreign_keys:
        return rows
    if offered is None and len(table.foreign_keys) == 1:
        lookup_df = _union_parent_keys(parents, table.foreign_keys)
        can_broadcast = False
        null_check = "IS NULL"
    else:
        if not isinstance(offered, MissingParents):
            offered = missing_parents(
                rows if offered is None else offered, table, parents
            )
        lookup_df, can_broadcast, null_check = *offered, "IS NOT NULL"
    checks, marker_columns = [], []
    for fk in table.foreign_keys:
        marker_column = f"_listed_{fk.column}"
        values_df = lookup_df.filter(f"parent_table = {literal(fk.parent.name)}")
        if can_broadcast:
            keys_df = broadcast(values_df.selectExpr(f"value AS {marker_column}"))
            rows = rows.join(keys_df, expr(f"{fk.column} = {marker_column}"), "left")
        else:
            keys_df = values_df.selectExpr(
                f"value AS {fk.column}", f"true AS {marker_column}"
            )
            rows = lookup(rows, keys_df, fk.column, "left")
        is_orphan = f"{fk.column} IS NOT NULL AND {marker_column} {null_check}"
        checks.append(build_check(fk.column, NO_PARENT, fk.column, when=is_orphan))
        marker_columns.append(marker_column)
    violations_sql = f"IF({IS_INVALID}, {VIOLATIONS}, {violations_array_sql(checks)})"
    return rows.withColumn(VIOLATIONS, expr(violations_sql)).drop(*marker_columns)


def count_orphans(rows: Mapping[str, DataFrame], tables: Sequence[Table]) -> DataFrame:
    """Count the non-null values checked, orphaned rows and missing parents per foreign key.

    Each child table is read once and aggregated to its distinct key values before the join.
    """
    table_fks = [(table, fk) for table in tables for fk in table.foreign_keys]
    group_columns = ["child_table", "child_column", "parent_table"]
    reference_counts_df = (
        union_all(
            _explode_foreign_keys(rows[table.name], table)
            for table in tables
            if table.foreign_keys
        )
        .filter("value IS NOT NULL")
        .groupBy(*group_columns, "value")
        .agg(expr("count(*) AS uses"))
    )
    parent_keys_df = _union_parent_keys(rows, [fk for _, fk in table_fks])
    zero_counts_df = create_literal_df(
        reference_counts_df.sparkSession,
        [(table.name, fk.column, fk.parent.name, 0, True) for table, fk in table_fks],
        "child_table string, child_column string, parent_table string, uses bigint, found boolean",
    )
    return (
        reference_counts_df.join(parent_keys_df, ["parent_table", "value"], "left")
        .drop("value")
        .unionByName(zero_counts_df)
        .groupBy(*group_columns)
        .agg(
            expr("sum(uses) AS checked"),
            expr("sum(IF(found, 0, uses)) AS orphans"),
            expr("count_if(found IS NULL) AS missing_parents"),
        )
    )


def _union_parent_keys(
    parents: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    return union_all(
        parents[parent.name].selectExpr(
            f"{literal(parent.name)} AS parent_table",
            f"{parent.row_id} AS value",
            "true AS found",
        )
        for parent in dict.fromkeys(fk.parent for fk in foreign_keys)
    )


def _explode_foreign_keys(rows: DataFrame, table: Table) -> DataFrame:
    fk_structs = array_of(
        struct_of(
            {
                "child_column": literal(fk.column),
                "parent_table": literal(fk.parent.name),
                "value": fk.column,
            }
        )
        for fk in table.foreign_keys
    )
    return rows.selectExpr(
        f"{literal(table.name)} AS child_table", f"inline({fk_structs})"
    )


class CascadingDelete:
    """Stages deletes across related tables and applies them to the rows only at the end.

    Only the keys of deleted parent rows are tracked between stages, so each table is rewritten
    once regardless of the number of stages. `tables` must list parents before their children.
    Small key sets are broadcast to avoid shuffling the table's rows.
    """

    def __init__(self, rows: Mapping[str, DataFrame], tables: Sequence[Table]) -> None:
        self._rows = rows
        self._tables = tables
        self._parents = {fk.parent for table in tables for fk in table.foreign_keys}
        self._deleted: dict[Table, DataFrame] = {}
        self._is_short = cache(lambda ids: ids.count() <= BROADCAST_IDS)

    def delete(self, root: Table, ids: DataFrame) -> DataFrame:
        """Stage a cascading delete of the `root` rows listed in the single column of `ids`.

        A row's delete is rejected entirely if a blocking row exists that it would not also remove.
        Returns the rejected deletes as `table_name`, `row_id` and `blocked_by`.
        """
        requested_df = self.remaining(root).selectExpr(f"{root.row_id} AS row_id")
        requested_df = requested_df.join(
            ids.toDF("row_id").distinct(), "row_id", "left_semi"
        )
        cascade_ids = self._reach(
            root, requested_df.selectExpr("row_id", "row_id AS root_id")
        )
        rejected_df = self._refusals(cascade_ids)
        for table, candidates_df in cascade_ids.items():
            if table is root or table in self._parents:
                deleted_df = lookup(candidates_df, rejected_df, "root_id", "left_anti")
                deleted_df = deleted_df.selectExpr("row_id", "true AS _gone")
                if table in self._deleted:
                    deleted_df = self._deleted[table].union(deleted_df)
                self._deleted[table] = materialize_to_files(deleted_df.distinct())
        return rejected_df.selectExpr(
            f"{literal(root.name)} AS table_name", "root_id AS row_id", "blocked_by"
        )

    def affected(self, table: Table) -> DataFrame:
        """Return the rows that the staged deletes remove or update, once per matching column."""
        rows = self._rows[table.name]
        ids_by_column = self._fatal_ids(table) | self._cleared_ids(table)
        matched_dfs = (
            self._meet(rows, column, deleted_df, "left_semi")
            for column, deleted_df in ids_by_column.items()
        )
        return union_all([rows.limit(0), *matched_dfs])

    def remaining(self, table: Table, rows: DataFrame | None = None) -> DataFrame:
        """Apply the staged deletes to the table or a subset of `rows`; `nulled` flags SET NULL."""
        rows = (self._rows[table.name] if rows is None else rows).selectExpr(
            "*", "false AS nulled"
        )
        for column, deleted_df in self._fatal_ids(table).items():
            rows = self._meet(rows, column, deleted_df, "left_anti")
        for column, deleted_df in self._cleared_ids(table).items():
            updates = {
                column: expr(f"IF(_gone, NULL, {column})"),
                "nulled": expr("nulled OR _gone IS NOT NULL"),
            }
            rows = (
                self._meet(rows, column, deleted_df, "left")
                .withColumns(updates)
                .drop("_gone")
            )
        return rows

    def leaves_in_place(self, table: Table) -> bool:
        """Return whether `remaining` avoids shuffling the table's rows."""
        ids_by_column = self._fatal_ids(table) | self._cleared_ids(table)
        return all(map(self._is_short, ids_by_column.values()))

    def _fatal_ids(self, table: Table) -> dict[str, DataFrame]:
        """Map each column to the ids that cause a row to be deleted."""
        if table in self._deleted:
            return {table.row_id: self._deleted[table]}
        foreign_keys = _filter_foreign_keys(table, OnDelete.CASCADE, self._deleted)
        return {fk.column: self._deleted[fk.parent] for fk in foreign_keys}

    def _cleared_ids(self, table: Table) -> dict[str, DataFrame]:
        """Map each column to the ids that are set to null."""
        foreign_keys = _filter_foreign_keys(table, OnDelete.SET_NULL, self._deleted)
        return {fk.column: self._deleted[fk.parent] for fk in foreign_keys}

    def _meet(
        self, rows: DataFrame, column: str, ids: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `column` of `rows` to `row_id` of the materialized `ids`, broadcasting if small."""
        if not self._is_short(ids):
            return lookup(rows, ids.withColumnRenamed("row_id", column), column, how)
        broadcast_df = broadcast(ids.withColumnRenamed("row_id", "_listed"))
        return rows.join(broadcast_df, expr(f"{column} = _listed"), how).drop("_listed")

    def _reach(self, root: Table, requested_df: DataFrame) -> dict[Table, DataFrame]:
        """Map each table to the `row_id` values that deleting each `root_id` would remove."""
        cascade_ids = {root: materialize_to_files(requested_df)}
        for table in self._tables:
            foreign_keys = _filter_foreign_keys(table, OnDelete.CASCADE, cascade_ids)
            if foreign_keys:
                children_df = self._children(table, foreign_keys, cascade_ids)
                cascade_ids[table] = (
                    materialize_to_files(children_df)
                    if table in self._parents
                    else children_df
                )
        return cascade_ids

    def _refusals(self, cascade_ids: Mapping[Table, DataFrame]) -> DataFrame:
        blocked_dfs = []
        for table in self._tables:
            foreign_keys = _filter_foreign_keys(table, OnDelete.BLOCK, cascade_ids)
            if foreign_keys:
                blockers_df = self._children(table, foreign_keys, cascade_ids)
                if table in cascade_ids:
                    blockers_df = blockers_df.join(
                        cascade_ids[table], ["row_id", "root_id"], "left_anti"
                    )
                blocked_dfs.append(
                    blockers_df.selectExpr(
                        "root_id", f"{literal(table.name)} AS blocked_by"
                    )
                )
        if not blocked_dfs:
            spark = next(iter(cascade_ids.values())).sparkSession
            return create_literal_df(spark, [], "root_id bigint, blocked_by string")
        return materialize_to_files(union_all(blocked_dfs).distinct())

    def _children(
        self,
        table: Table,
        foreign_keys: Sequence[ForeignKey],
        cascade_ids: Mapping[Table, DataFrame],
    ) -> DataFrame:
        rows = self.remaining(table)
        return union_all(
            rows.selectExpr(f"{table.row_id} AS child_id", f"{fk.column} AS row_id")
            .transform(self._meet, "row_id", cascade_ids[fk.parent])
            .selectExpr("child_id AS row_id", "root_id")
            for fk in foreign_keys
        )


def _filter_foreign_keys(
    table: Table, rule: OnDelete, parents: Mapping[Table, DataFrame]
) -> list[ForeignKey]:
    return [
        fk for fk in table.foreign_keys if fk.on_delete is rule and fk.parent in parents
    ]
