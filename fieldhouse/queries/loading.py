"""Load and merge jobs. Each writes its target and quarantine tables, then reads back the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fieldhouse.functions import json
from fieldhouse.functions.numbers import to_decimal_or_fail, finite_or_null
from fieldhouse.functions.sql import quoted, struct_of
from fieldhouse.model import tables
from fieldhouse.model.spec import Table
from fieldhouse.model.vocabulary import (
    BATTING_SPEC,
    CATEGORY_COLUMNS,
    PITCHING_SPEC,
    PRICE_CATEGORIES,
    PRICE_MEASURES,
)
from fieldhouse.operators.frames import union_all
from fieldhouse.plans import incremental
from fieldhouse.plans.delete import delete_rows
from fieldhouse.plans.load import load_tables
from fieldhouse.queries.inputs import (
    OPTIONS,
    get_database_url,
    group_stats,
    load_full_snapshot,
    create_scratch_warehouse,
    read_table_list,
    read_stored_table,
)
from fieldhouse.reports import lookups
from fieldhouse.session import concurrent_jobs, materialize
from fieldhouse.shredding.players import classify
from fieldhouse.sources.database import Database
from fieldhouse.sources.feeds import PLAYER_FEED, FeedFolder, read_feed, read_table
from fieldhouse.sources.warehouse import Snapshot


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all 14 tables and return a load report that accounts for every source row."""
    return load_full_snapshot(spark, data_dir)[tables.LOAD_REPORT]


def classify_player_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each player record as batting or pitching by type marker, falling back to stat keys."""
    return classify(read_feed(spark, data_dir, PLAYER_FEED))


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one biography per player, deduplicating on each unique id and keeping the first record."""
    return _load_without_generated_columns(spark, data_dir, tables.PLAYERS)


def load_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batting stats, keeping the last record for each player and period."""
    return group_stats(
        _load_without_generated_columns(spark, data_dir, tables.BATTING), BATTING_SPEC
    )


def load_pitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pitching stats, keeping the last record for each player and period."""
    return group_stats(
        _load_without_generated_columns(spark, data_dir, tables.PITCHING), PITCHING_SPEC
    )


def load_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each player's projection and tracking blobs as schemaless JSON."""
    return _load_without_generated_columns(spark, data_dir, tables.PROJECTIONS)


def load_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each player's valuation per scenario and position, including its surrogate key."""
    return _load_table(spark, data_dir, tables.VALUATIONS).drop(
        *tables.VALUATIONS.audit_columns
    )


def load_valuation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the z-score and dollar value per category for each valuation."""
    return _load_without_generated_columns(spark, data_dir, tables.VALUATION_DETAILS)


def load_position_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load auction prices per league, position and scenario, with one struct per measure."""
    prices_df = _load_without_generated_columns(
        spark, data_dir, tables.POSITION_SUMMARY
    )
    measure_fields = {
        measure: {
            CATEGORY_COLUMNS.get(category, category): quoted(f"{measure}_{category}")
            for category in PRICE_CATEGORIES
        }
        for measure in PRICE_MEASURES
    }
    other_columns = (
        name for name in prices_df.columns if not name.startswith(PRICE_MEASURES)
    )
    return prices_df.selectExpr(
        *other_columns,
        *(
            f"{struct_of(fields)} AS {measure}"
            for measure, fields in measure_fields.items()
        ),
    )


def load_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row of settings per league, including its cap on pitcher starts."""
    return _load_without_generated_columns(spark, data_dir, tables.LEAGUES)


def load_scoring_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each league's ordered scoring categories by stat type."""
    return _load_without_generated_columns(spark, data_dir, tables.SCORING_CATEGORIES)


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per fantasy team, with its win-loss record and transaction counters."""
    return _load_without_generated_columns(spark, data_dir, tables.TEAMS)


def load_roster_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per team, player and season from the eleven position fields."""
    return _load_without_generated_columns(spark, data_dir, tables.ROSTER_SLOTS)


def load_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each player's team in each league; on conflict, the first file takes precedence."""
    return _load_without_generated_columns(spark, data_dir, tables.ASSIGNMENTS)


def load_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per matchup, with both teams' pitcher starts."""
    return _load_without_generated_columns(spark, data_dir, tables.MATCHUPS)


def load_matchup_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both teams' category results for each matchup, with a placeholder for a bye."""
    return _load_without_generated_columns(spark, data_dir, tables.MATCHUP_CATEGORIES)


def insert_new_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only new players and return the full table, with each row's `origin`."""
    existing_df = read_stored_table(spark, data_dir, tables.PLAYERS)
    origins_df = existing_df.selectExpr("id_espn", "'stored' AS origin")
    merged_df = _load_with_new_players(spark, data_dir, existing_df)[
        tables.PLAYERS.name
    ]
    return merged_df.join(origins_df, "id_espn", "left").fillna({"origin": "inserted"})


def refused_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected on insert because another player already has their `id_xmlbam`."""
    snapshot = _load_with_new_players(
        spark, data_dir, read_stored_table(spark, data_dir, tables.PLAYERS)
    )
    record_expr = json.parse_trusted(
        "record", {"id_espn": "bigint", "id_xmlbam": "bigint", "name": "string"}
    )
    conflicts_df = snapshot[tables.QUARANTINE].filter("reason = 'conflict'")
    return conflicts_df.selectExpr(
        "delivery_id",
        f"inline(array({record_expr}))",
        "bigint(violations[0].value) AS held_by",
    )


def upsert_batting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored batting table and return it with each row's `action`."""
    table = tables.BATTING
    join_keys = list(tables.BATTING.key)
    existing_df = read_stored_table(spark, data_dir, table)
    warehouse = create_scratch_warehouse(spark, "batting")
    incremental.partition_by_season(warehouse, table, existing_df)
    incoming_df = incremental.upsert_rows(
        FeedFolder(spark, data_dir), warehouse, table, OPTIONS
    )
    action_expr = (
        "IF(was_offered, IF(was_stored, 'updated', 'inserted'), 'kept') AS action"
    )
    merged_df = (
        warehouse.snapshot()[table.name]
        .join(
            existing_df.selectExpr(*join_keys, "true AS was_stored"), join_keys, "left"
        )
        .join(
            incoming_df.selectExpr(*join_keys, "true AS was_offered"), join_keys, "left"
        )
        .selectExpr(*map(quoted, table.stored_columns), action_expr)
    )
    return group_stats(merged_df, BATTING_SPEC)


def refresh_season_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one season partition, then return row counts and home runs per season and period."""
    table = tables.BATTING
    warehouse = create_scratch_warehouse(spark, "history")
    incremental.partition_by_season(
        warehouse, table, read_stored_table(spark, data_dir, table)
    )
    incremental.refresh_season(FeedFolder(spark, data_dir), warehouse, table, OPTIONS)
    return (
        warehouse.snapshot()[table.name]
        .groupBy("season_id", "stat_period")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count({finite_or_null('HR')}) AS hr_rows"),
            expr(f"sum({to_decimal_or_fail('HR', 'decimal(38,3)')}) AS hr_total"),
        )
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the queued delete requests after a full load and report the effect on each table."""
    warehouse = load_full_snapshot(spark, data_dir).warehouse
    return delete_rows(warehouse, read_table(spark, data_dir, "delete_requests"))


def lookup_player_or_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run roster slot point lookups for the lowest, highest and most frequent player and team ids."""
    warehouse = create_scratch_warehouse(spark, "rosters")
    snapshot = load_tables(
        FeedFolder(spark, data_dir), warehouse, lookups.LOOKUP_TABLES, OPTIONS
    )
    requests = lookups.select_sample_lookups(snapshot[tables.ROSTER_SLOTS.name])

    def run_lookup(kind: str, request: str, entity_id: int) -> DataFrame:
        slots_df = lookups.lookup_roster_slots(snapshot, kind, entity_id)
        return slots_df.select(
            lit(kind).alias("kind"), lit(request).alias("request"), "*"
        )

    # With no roster slots there are no ids to sample, so look up a dummy id to get an empty result.
    with concurrent_jobs(spark) as submit:
        futures = [
            submit(run_lookup, *request)
            for request in requests or [("team", "lowest", 0)]
        ]
    return union_all(future.result() for future in futures)


def database_batch_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert roster slots into a database twice to exercise idempotency, then summarize the table."""
    table = tables.ROSTER_SLOTS
    database = Database(spark, get_database_url(spark))
    [slots_df] = read_table_list(spark, data_dir, table)
    slots_df = materialize(slots_df.select(*table.columns))
    database.ensure_table(table, table.columns)
    database.insert_new(table.name, slots_df, table.key)
    database.insert_new(table.name, slots_df, table.key)
    return (
        database[table.name]
        .groupBy("season_id", "lineup_slot")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT team_id) AS teams"),
            expr("count(DISTINCT player_id) AS players"),
            expr("sum(keeper_value) AS keeper_total"),
            expr("max(acquisition_date) AS last_acquired"),
        )
    )


def _load_with_new_players(
    spark: SparkSession, data_dir: str, existing_df: DataFrame
) -> Snapshot:
    warehouse = create_scratch_warehouse(
        spark, "players", {tables.PLAYERS.name: existing_df}
    )
    incremental.insert_new_rows(
        FeedFolder(spark, data_dir), warehouse, tables.PLAYERS, OPTIONS
    )
    return warehouse.snapshot()


def _load_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, table.name)
    return load_tables(FeedFolder(spark, data_dir), warehouse, [table], OPTIONS)[
        table.name
    ]


def _load_without_generated_columns(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    generated_columns = set(table.stored_columns) - set(table.columns)
    return _load_table(spark, data_dir, table).drop(*generated_columns)
