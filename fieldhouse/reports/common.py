"""Filters and transformations shared by several reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldhouse.functions.sql import array_of, literal, struct_of
from fieldhouse.model.spec import Table
from fieldhouse.model.tables import PLAYER_FACT_TABLES
from fieldhouse.model.vocabulary import CURRENT_PERIOD
from fieldhouse.sources.copies import Tables

_MATCHUP_COLUMNS = (
    "matchup_id league_id season_id period_id is_bye_week winner_id".split()
)


def filter_by_season(facts: DataFrame, season: int | None) -> DataFrame:
    """Filter a player fact table to one season, defaulting to the latest in the table."""
    target_season = facts.agg(F.max("season_id")).scalar() if season is None else season
    return facts.filter(col("season_id") == target_season)


def filter_tables_by_season(
    tables: Tables, specs: Iterable[Table], season: int | None
) -> dict[str, DataFrame]:
    """Return the requested tables by name, with player fact tables filtered to one season."""
    dfs = {table.name: tables[table.name] for table in specs}
    fact_table_names = (table.name for table in PLAYER_FACT_TABLES if table.name in dfs)
    return dfs | {
        name: filter_by_season(dfs[name], season) for name in fact_table_names
    }


def filter_by_period(stats: DataFrame, period: str = CURRENT_PERIOD) -> DataFrame:
    """Filter batting or pitching rows to one stat period."""
    return stats.filter(f"stat_period = {literal(period)}")


def unpivot_matchup_sides(matchups: DataFrame) -> DataFrame:
    """Unpivot each matchup to one row per non-null team, with score, games started and opponent."""
    sides_sql = array_of(
        struct_of(
            {
                "side": str(side),
                "team_id": f"team{side}_id",
                "opponent_id": f"team{opponent_side}_id",
                "score": f"team{side}_score",
                "gs_value": f"team{side}_gs_value",
                "gs_limit_exceeded": f"team{side}_gs_limit_exceeded",
            }
        )
        for side, opponent_side in ((1, 2), (2, 1))
    )
    return matchups.selectExpr(*_MATCHUP_COLUMNS, f"inline({sides_sql})").filter(
        "team_id IS NOT NULL"
    )


def filter_decided_games(matchups: DataFrame) -> DataFrame:
    """Return non-bye matchups between two different teams where one of them won."""
    return matchups.filter(
        "is_bye_week IS NOT TRUE AND team1_id <> team2_id AND winner_id IN (team1_id, team2_id)"
    )
