"""Helpers for reading query inputs and creating scratch output locations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.errors import ConfigurationError
from fieldhouse.functions.sql import quoted, row_of
from fieldhouse.model.spec import Table
from fieldhouse.model.tables import BATTING, PLAYER_FACT_TABLES, PLAYERS
from fieldhouse.model.vocabulary import StatSpec
from fieldhouse.operators.frames import union_all
from fieldhouse.plans.derive import derive_tables
from fieldhouse.plans.load import LoadOptions, load_dataset
from fieldhouse.session import is_local_mode, new_scratch_path
from fieldhouse.sources import database
from fieldhouse.sources.copies import open_dataset
from fieldhouse.sources.feeds import FeedFolder, read_table
from fieldhouse.sources.transfer import locate
from fieldhouse.sources.warehouse import Snapshot, Warehouse

# Default season for the player feeds.
SEASON = 2026
# Queries write rows with a fixed timestamp so that reruns produce identical results.
OPTIONS = LoadOptions(season=SEASON, run_time=datetime(SEASON, 11, 1))
JDBC_URL_CONFIG_KEY = f"{database.JDBC_CONFIG_PREFIX}.url"

_STORED_FILES = {PLAYERS: "stored_players", BATTING: "stored_batting"}


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *tables: Table,
    season: int | None = None,
    with_ids: Sequence[Table] = (),
) -> dict[str, DataFrame]:
    """Read tables from a stored dataset, or derive them from the feeds if there is none.

    Returns DataFrames keyed by table name, in the given order. Player facts derived from feeds are
    assigned to `season`, which defaults to `SEASON`.
    """
    dataset = open_dataset(spark, data_dir)
    if dataset:
        return {table.name: dataset[table.name] for table in tables}
    return derive_tables(
        FeedFolder(spark, data_dir), tables, season or SEASON, with_ids=with_ids
    )


def read_table_list(
    spark: SparkSession, data_dir: str, *tables: Table, season: int | None = None
) -> list[DataFrame]:
    """Return the DataFrames from `read_tables` as a list."""
    return list(read_tables(spark, data_dir, *tables, season=season).values())


def get_latest_season(spark: SparkSession, data_dir: str, default: int = SEASON) -> int:
    """Return the latest season in a stored dataset's player fact tables, or `default` for feeds."""
    dataset = open_dataset(spark, data_dir)
    season_dfs = [
        dataset[t.name].select("season_id")
        for t in PLAYER_FACT_TABLES
        if t.name in dataset
    ]
    return season_dfs and union_all(season_dfs).groupBy().max().first()[0] or default


def read_table_list_with_season(
    spark: SparkSession, data_dir: str, season: int | None, *tables: Table
) -> list:
    """Return the DataFrames from `read_table_list`, followed by the season (latest by default)."""
    season = season or get_latest_season(spark, data_dir)
    return [*read_table_list(spark, data_dir, *tables, season=season), season]


def read_tables_with_season(
    spark: SparkSession, data_dir: str, season: int | None, *tables: Table
) -> tuple[dict[str, DataFrame], int]:
    """Like `read_table_list_with_season`, but return the DataFrames keyed by table name."""
    season = season or get_latest_season(spark, data_dir)
    parent_tables = [link.parent for table in tables for link in table.surrogate_links]
    return (
        read_tables(spark, data_dir, *tables, season=season, with_ids=parent_tables),
        season,
    )


def read_stored_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the players or batting table written by previous loads."""
    return read_table(spark, data_dir, _STORED_FILES[table])


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the stored players and batting tables, keyed by table name."""
    return {
        table.name: read_stored_table(spark, data_dir, table) for table in _STORED_FILES
    }


def create_scratch_warehouse(
    spark: SparkSession, label: str, tables: Mapping[str, DataFrame] | None = None
) -> Warehouse:
    """Create a warehouse in a new scratch directory, optionally seeded with a copy of `tables`."""
    warehouse = Warehouse(spark, new_scratch_path(spark, label))
    if tables:
        with warehouse.transaction() as transaction:
            for name, df in tables.items():
                transaction.replace(name, df)
    return warehouse


def load_full_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Run a full load of the feeds into a new warehouse and return its snapshot."""
    return load_dataset(
        FeedFolder(spark, data_dir), create_scratch_warehouse(spark, "dataset"), OPTIONS
    )


def get_database_url(spark: SparkSession) -> str:
    """Return `spark.fieldhouse.jdbc.url` if set, otherwise the JDBC URL of a new embedded database.

    An embedded database is visible to only one process, so the URL must be set on a cluster.
    """
    if url := spark.conf.get(JDBC_URL_CONFIG_KEY, None):
        return url
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"Set {JDBC_URL_CONFIG_KEY} to a database that executors can reach"
        )
    _, path = locate(new_scratch_path(spark, "database"))
    spark._jvm.System.setProperty("derby.stream.error.file", f"{path}.log")
    return f"jdbc:derby:memory:{path};create=true"


def group_stats(df: DataFrame, spec: StatSpec) -> DataFrame:
    """Nest the stat columns of a wide table into one struct per stat group, for display."""
    columns = df.columns
    first_index = columns.index(spec.stats[0])
    last_index = columns.index(spec.stats[-1])
    struct_exprs = (
        f"{row_of(stats.split())} AS {name}" for name, stats in spec.groups.items()
    )
    return df.selectExpr(
        *map(quoted, columns[:first_index]),
        *struct_exprs,
        *map(quoted, columns[last_index + 1 :]),
    )
