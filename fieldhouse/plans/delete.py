"""Process queued delete requests according to the tables' cascade, set-null and restrict rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.model.spec import OnDelete, Table
from fieldhouse.model.tables import (
    DATA_TABLES,
    LEAGUES,
    MATCHUPS,
    PLAYERS,
    REFUSED_DELETES,
    TEAMS,
)
from fieldhouse.operators.frames import create_literal_df, count_table_rows, union_all
from fieldhouse.operators.integrity import CascadingDelete
from fieldhouse.operators.merge import select_stored_columns
from fieldhouse.plans.changes import replace_parts
from fieldhouse.session import concurrent_jobs, tuned
from fieldhouse.sources.warehouse import Warehouse

# Target table per request column. Matchups precede leagues and teams, whose deletes they block.
DELETE_STAGES = {
    "player_id": PLAYERS,
    "matchup_id": MATCHUPS,
    "league_id": LEAGUES,
    "team_id": TEAMS,
}


def delete_rows(warehouse: Warehouse, requests_df: DataFrame) -> DataFrame:
    """Apply the delete requests in one commit and return per-table row counts by outcome.

    Only buckets with deleted or updated rows are rewritten; only ids are read from the others.
    Refused deletes are recorded in `refused_deletes` along with the table that blocks them.
    """
    spark = warehouse.spark
    with tuned(spark), warehouse.transaction() as transaction, concurrent_jobs(
        spark
    ) as submit:
        original_dfs = {table.name: transaction[table.name] for table in DATA_TABLES}
        deletion = CascadingDelete(original_dfs, DATA_TABLES)
        refused_dfs = [
            deletion.delete(table, requests_df.select(name))
            for name, table in DELETE_STAGES.items()
        ]

        def apply_deletes(table: Table) -> tuple[str, int]:
            parts = transaction.locate(table.name, deletion.affected(table)).parts
            if not parts:
                return table.name, 0
            remaining_df = deletion.remaining(
                table, transaction.read(table.name, parts)
            )
            keeps_partitioning = deletion.leaves_in_place(table)
            replace_parts(
                transaction,
                table.name,
                parts,
                select_stored_columns(remaining_df, table),
                keeps_partitioning,
            )
            has_set_null_fk = any(
                fk.on_delete is OnDelete.SET_NULL for fk in table.foreign_keys
            )
            return table.name, (
                remaining_df.filter("nulled").count() if has_set_null_fk else 0
            )

        submit(transaction.replace, REFUSED_DELETES, union_all(refused_dfs))
        futures = [submit(apply_deletes, table) for table in DATA_TABLES]

    nulled_counts = [future.result() for future in futures]
    refused_by_table = transaction[REFUSED_DELETES].groupBy("table_name")
    return (
        create_literal_df(spark, nulled_counts, "table_name string, nulled bigint")
        .join(count_table_rows(original_dfs, "rows_before"), "table_name")
        .join(
            count_table_rows(
                {name: transaction[name] for name in original_dfs}, "rows_after"
            ),
            "table_name",
        )
        .join(
            refused_by_table.agg(expr("count(DISTINCT row_id) AS refused")),
            "table_name",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "table_name",
            "rows_before",
            "rows_before - rows_after AS deleted",
            "nulled",
            "refused",
            "rows_after",
        )
    )
