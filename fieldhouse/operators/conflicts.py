"""Resolve unique key conflicts with the same result as inserting the rows one at a time."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, row_number

from fieldhouse.functions.sql import alias_exprs, array_of, quoted, row_of
from fieldhouse.model.spec import Table
from fieldhouse.operators.components import connected_components
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.sequence import Keys, top_n_per_group
from fieldhouse.session import materialize, materialize_to_files

MAX_ROWS_PER_TASK = 500_000
LOSERS, DISPLACED = "losers", "displaced"


def keep_first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Keys
) -> DataFrame:
    """Return the first row per key. Each task emits one row per key, which limits skew."""
    return top_n_per_group(rows, key, order_by, 1, "_turn").drop("_turn")


def resolve_conflicts(
    rows: DataFrame,
    table: Table,
    arrival: Sequence[str],
    exempt: str = "false",
    task_limit: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate rows on the table's unique keys according to its conflict policy.

    The `arrival` columns must define a unique row order. A key containing a null never conflicts.
    Rows matching the `exempt` predicate are always kept and never displace other rows.
    """
    order_by = [desc(name) for name in arrival] if table.last_wins else arrival
    keyed_df, keys = _with_conflict_keys(rows, table, arrival, exempt)
    deduped_df = _flag_superseded(
        keep_first_per_key(keyed_df, keys, order_by), table, arrival, task_limit
    )
    return deduped_df.filter(f"NOT {DISPLACED}").drop(DISPLACED)


def resolve_conflicts_with_counts(
    rows: DataFrame, table: Table, arrival: Sequence[str], exempt: str = "false"
) -> DataFrame:
    """Deduplicate like `resolve_conflicts`, but account for every discarded row.

    `losers` counts the duplicates that matched a row on all keys, and is partially aggregated
    before the shuffle. A row that then loses a conflict on just one of two unique keys stays in
    the result, flagged as `displaced`.
    """
    keyed_df, keys = _with_conflict_keys(rows, table, arrival, exempt)
    payload = row_of(name for name in rows.columns if name not in keys)
    winner_sql = (
        f"{'max_by' if table.last_wins else 'min_by'}({payload}, {_turn(arrival)})"
    )
    deduped_df = (
        keyed_df.groupBy(*keys)
        .agg(expr(f"{winner_sql} AS _winner"), expr(f"count(*) - 1 AS {LOSERS}"))
        .select(*keys, "_winner.*", LOSERS)
    )
    return _flag_superseded(deduped_df, table, arrival, MAX_ROWS_PER_TASK)


def resolve_conflicts_by_group(
    rows: DataFrame,
    table: Table,
    arrival: Sequence[str],
    exempt: str,
    group_sql: str,
    groups: int,
    sort_exprs: Mapping[str, str],
) -> DataFrame:
    """Deduplicate like `resolve_conflicts_with_counts`, with one output partition per group.

    Supports a single unique key only. `group_sql` must derive a number below `groups` from the
    key. Exempt rows may go to any partition. There is no partial aggregation before the shuffle,
    so groups should be of similar size. Each partition is sorted by the columns that `sort_exprs`
    adds, which must also be derived from the key.
    """
    keyed_df, keys = _with_conflict_keys(rows, table, arrival, exempt)
    partition_id = f"IF({exempt}, pmod(hash(_apart), {groups}), {group_sql})"
    partitioned_df = keyed_df.selectExpr(
        "*", f"int({partition_id}) AS _task"
    ).repartitionById(groups, "_task")
    partitioned_df = partitioned_df.selectExpr("*", *alias_exprs(sort_exprs))
    order_by = [desc(name) for name in arrival] if table.last_wins else arrival
    key_window = Window.partitionBy(*sort_exprs, *keys, "_task").orderBy(*order_by)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "_turn": row_number().over(key_window),
        LOSERS: count("*").over(full_window) - 1,
    }
    deduped_df = partitioned_df.withColumns(window_columns).filter("_turn = 1")
    return deduped_df.selectExpr(
        "* EXCEPT (_apart, _task, _turn)", f"false AS {DISPLACED}"
    )


def _turn(arrival: Sequence[str]) -> str:
    return row_of(arrival) if len(arrival) > 1 else quoted(arrival[0])


def _with_conflict_keys(
    rows: DataFrame, table: Table, arrival: Sequence[str], exempt: str
) -> tuple[DataFrame, list[str]]:
    """Return the rows and their deduplication keys; `_apart` is unique if a row cannot conflict."""
    keys = [name for key in table.unique_keys for name in key]
    null_checks = [f"{quoted(name)} IS NULL" for name in keys]
    cannot_conflict = (
        f"{exempt} OR {(' AND ' if table.also_unique else ' OR ').join(null_checks)}"
    )
    keyed_df = rows.selectExpr(
        "*", f"IF({cannot_conflict}, {_turn(arrival)}, NULL) AS _apart"
    )
    return keyed_df, [*keys, "_apart"]


def _flag_superseded(
    rows: DataFrame, table: Table, arrival: Sequence[str], task_limit: int
) -> DataFrame:
    if not table.also_unique:
        return rows.selectExpr("* EXCEPT (_apart)", f"false AS {DISPLACED}")
    rows = materialize(rows).withColumn("_arrival", expr(row_of(arrival)))
    keys = (*table.key, table.also_unique)
    key_values = array_of(
        f"concat('{index}:', {quoted(name)})" for index, name in enumerate(keys)
    )
    candidates_df = rows.filter("_apart IS NULL")
    key_values_df = candidates_df.selectExpr(
        "_arrival", f"array_compact({key_values}) AS claims"
    )
    superseded_df = _find_superseded_rows(key_values_df, task_limit).selectExpr(
        "_arrival", f"true AS {DISPLACED}"
    )
    flagged_df = rows.join(superseded_df, "_arrival", "left").fillna({DISPLACED: False})
    return flagged_df.drop("_arrival", "_apart")


def _find_superseded_rows(rows: DataFrame, task_limit: int) -> DataFrame:
    """Return the rows that share a key value with an earlier *retained* row.

    A row that arrives first for all its key values is retained and supersedes later rows that
    share any of them. This resolves everything except chains like (1,A), (2,A), (2,B), where the
    earlier row may itself be superseded.
    """
    exploded_df = rows.selectExpr("*", "explode(claims) AS claim")
    duplicate_keys_df = (
        exploded_df.groupBy("claim")
        .agg(expr("min(_arrival) AS ahead"), expr("count(*) AS claimants"))
        .filter("claimants > 1")
    )
    later_df = lookup(exploded_df, duplicate_keys_df, "claim").filter(
        "_arrival > ahead"
    )
    maybe_superseded_df = later_df.selectExpr("_arrival AS ahead", "true AS may_lose")
    conflicts_df = materialize_to_files(
        lookup(later_df, maybe_superseded_df, "ahead", "left")
        .groupBy("_arrival", "claims")
        .agg(expr("every(may_lose IS NOT NULL) AS chained"))
    )
    chained_df = conflicts_df.filter("chained").drop("chained")
    return conflicts_df.join(
        _resolve_conflict_chains(chained_df, task_limit), "_arrival", "left_anti"
    )


def _resolve_conflict_chains(chained_df: DataFrame, task_limit: int) -> DataFrame:
    """Resolve chained conflicts in arrival order and return the retained rows.

    Chains are independent, so they are resolved in parallel. A long chain is processed in batches
    of at most `task_limit` rows, earliest first, since later rows cannot affect earlier ones. If
    all chains together fit within the limit, the connected components step is skipped.
    """
    if chained_df.count() <= task_limit:
        return _select_greedily(chained_df.selectExpr("*", "'' AS chain"))
    edges_df = chained_df.selectExpr("claims[0] AS a", "element_at(claims, -1) AS b")
    chains_df = connected_components(edges_df, task_limit).toDF("node", "chain")
    pending_df = lookup(
        chained_df.selectExpr("*", "claims[0] AS node"), chains_df, "node"
    )
    retained_dfs = []
    while (
        not pending_df.groupBy("chain")
        .count()
        .filter(f"count > {task_limit}")
        .isEmpty()
    ):
        earliest_df = top_n_per_group(pending_df, ["chain"], ["_arrival"], task_limit)
        retained_dfs.append(materialize_to_files(_select_greedily(earliest_df)))
        used_keys_df = retained_dfs[-1].selectExpr("explode(claims) AS claim")
        resolved_df = lookup(
            pending_df.selectExpr("_arrival", "explode(claims) AS claim"),
            used_keys_df,
            "claim",
        )
        pending_df = materialize_to_files(
            pending_df.join(resolved_df, "_arrival", "left_anti")
        )
    return reduce(DataFrame.unionByName, retained_dfs, _select_greedily(pending_df))


def _select_greedily(rows: DataFrame) -> DataFrame:
    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_chain, used_keys = None, set()
        for batch in batches:
            keep_mask = []
            for row in batch.select(["chain", "claims"]).to_pylist():
                if row["chain"] != current_chain:
                    current_chain, used_keys = row["chain"], set()
                keep_mask.append(used_keys.isdisjoint(row["claims"]))
                if keep_mask[-1]:
                    used_keys.update(row["claims"])
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    rows = rows.select("chain", "_arrival", "claims")
    sorted_df = rows.repartition("chain").sortWithinPartitions("chain", "_arrival")
    return sorted_df.mapInArrow(deduplicate_partition, rows.schema)
