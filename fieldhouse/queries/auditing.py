"""Data quality audits for the feeds and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.audits import consistency, drift, health
from fieldhouse.model import tables
from fieldhouse.operators.conform import IS_VALID
from fieldhouse.operators.integrity import count_orphans
from fieldhouse.plans.derive import Derivation
from fieldhouse.plans.load import quarantine_invalid_records
from fieldhouse.plans.quarantine import count_violations
from fieldhouse.queries.inputs import (
    SEASON,
    load_full_snapshot,
    create_scratch_warehouse,
    read_tables,
    read_table_list_with_season,
    read_table_list,
    read_stored_table,
    read_stored_tables,
)
from fieldhouse.reports.common import filter_by_season
from fieldhouse.session import materialize_in_small_partitions
from fieldhouse.sources.feeds import PLAYER_FEED, FeedFolder, read_feed


def verify_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table counts for a fresh load and for a replica containing only the stored tables."""
    warehouses = {
        "primary": load_full_snapshot(spark, data_dir).warehouse,
        "replica": create_scratch_warehouse(
            spark, "replica", read_stored_tables(spark, data_dir)
        ),
    }
    return health.verify_copies(
        spark, {name: warehouse.root.uri for name, warehouse in warehouses.items()}
    )


def smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict smoke checks on the tables written by a fresh load."""
    return health.smoke_check(spark, load_full_snapshot(spark, data_dir))


def key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the document keys in each league file that no shredder recognizes."""
    return drift.key_drift(FeedFolder(spark, data_dir))


def stat_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stat keys in the player feed that are not mapped to a column."""
    return drift.stat_key_drift(read_feed(spark, data_dir, PLAYER_FEED))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records a load would reject, and count violations by delivery, column and rule."""
    warehouse = create_scratch_warehouse(spark, "quarantine")
    return count_violations(
        quarantine_invalid_records(FeedFolder(spark, data_dir), warehouse, SEASON)
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned child rows for each of the 19 foreign keys."""
    related_tables = [
        table for table in tables.DATA_TABLES if table is not tables.POSITION_SUMMARY
    ]
    table_dfs = read_tables(
        spark, data_dir, *related_tables, with_ids=[tables.VALUATIONS]
    )
    return count_orphans(table_dfs, related_tables)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard row count rules and report whether each passes."""
    tables_to_check = dict.fromkeys(rule.table for rule in health.STANDARD_RULES)
    return health.quality_checks(read_tables(spark, data_dir, *tables_to_check))


def scenario_coverage(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Return players whose valuations for a season are missing any of the five scenarios."""
    inputs = read_table_list_with_season(
        spark, data_dir, season, tables.PLAYERS, tables.VALUATIONS
    )
    players_df, valuations_df, season = inputs
    return consistency.scenario_coverage(
        players_df, filter_by_season(valuations_df, season)
    )


def contested_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players on multiple teams in one league; a load keeps only the first assignment."""
    derivation = Derivation(FeedFolder(spark, data_dir), [tables.ASSIGNMENTS])
    return consistency.contested_players(
        derivation.checked(tables.ASSIGNMENTS).filter(IS_VALID)
    )


def batting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting rows and stats that differ between the stored season and the feed."""
    [incoming_df] = read_table_list(spark, data_dir, tables.BATTING)
    return consistency.batting_changes(
        read_stored_table(spark, data_dir, tables.BATTING), incoming_df, SEASON
    )


def matchup_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matchup sides whose score does not match their category results."""
    inputs = read_table_list(
        spark, data_dir, tables.MATCHUPS, tables.MATCHUP_CATEGORIES
    )
    return materialize_in_small_partitions(consistency.matchup_score_audit(*inputs))


def games_started_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's pitcher starts with its league's cap."""
    inputs = read_table_list(spark, data_dir, tables.MATCHUPS, tables.LEAGUES)
    return consistency.games_started_cap_report(*inputs)
