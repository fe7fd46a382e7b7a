"""Point lookups for a single player or team that read only a few pages of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from fieldhouse.functions.numbers import finite_columns
from fieldhouse.functions.sql import literal
from fieldhouse.model.tables import BATTING, PLAYERS, ROSTER_SLOTS, TEAMS
from fieldhouse.model.vocabulary import CURRENT_PERIOD
from fieldhouse.operators.conflicts import keep_first_per_key
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.operators.joins import lookup
from fieldhouse.session import concurrent_jobs, materialize_to_files
from fieldhouse.sources.warehouse import Snapshot

# Maps each supported lookup kind to its id column in the roster slots table.
ID_COLUMN_BY_KIND = {"player": "player_id", "team": "team_id"}
LOOKUP_TABLES = (PLAYERS, BATTING, TEAMS, ROSTER_SLOTS)

_SLOT_COLUMNS = ("team_id", "player_id", "season_id", "lineup_slot")
_STATS = ("AVG", "HR", "RBI")


def lookup_roster_slots(
    snapshot: Snapshot, kind: str, entity_id: int, season: int | None = None
) -> DataFrame:
    """Return all roster slots for one player or team, with names and current batting stats.

    Reads are pruned to the buckets and pages that can contain the relevant ids. Batting stats come
    from `season`, defaulting to each player's latest. An unknown id returns no rows. If a slot's
    team or player is missing, the corresponding columns are null.
    """
    spark = snapshot.warehouse.spark
    key_df = create_literal_df(
        spark, [(entity_id,)], f"{ID_COLUMN_BY_KIND[kind]} bigint"
    )
    slots = snapshot.near(ROSTER_SLOTS.name, key_df).filter(
        col(ID_COLUMN_BY_KIND[kind]) == entity_id
    )
    slots = materialize_to_files(slots.select(*_SLOT_COLUMNS))
    season_key = {} if season is None else {"season_id": lit(season)}
    with concurrent_jobs(spark) as submit:
        teams_future = submit(snapshot.near, TEAMS.name, slots.select("team_id"))
        players_future = submit(
            snapshot.near, PLAYERS.name, slots.selectExpr("player_id AS id_espn")
        )
        batting_future = submit(
            snapshot.near,
            BATTING.name,
            slots.select("player_id").withColumns(season_key),
        )

    current_batting = batting_future.result().filter(
        f"stat_period = {literal(CURRENT_PERIOD)}"
    )
    if season is not None:
        current_batting = current_batting.filter(col("season_id") == season)
    latest_batting = keep_first_per_key(
        current_batting, ["player_id"], [desc("season_id")]
    )
    player_details = (
        players_future.result()
        .selectExpr("id_espn AS player_id", "name", "primary_position")
        .join(
            latest_batting.selectExpr("player_id", *finite_columns(*_STATS)),
            "player_id",
            "left",
        )
    )
    slots_with_teams = lookup(
        slots, teams_future.result().select("team_id", "team_name"), "team_id", "left"
    )
    return lookup(slots_with_teams, player_details, "player_id", "left")


def select_sample_lookups(roster_slots: DataFrame) -> list[tuple[str, str, int]]:
    """Return the lowest, highest and most frequent id per kind; empty if there are no slots."""
    stack_args = ", ".join(
        f"{literal(kind)}, {column}" for kind, column in ID_COLUMN_BY_KIND.items()
    )
    return (
        roster_slots.selectExpr(
            f"stack({len(ID_COLUMN_BY_KIND)}, {stack_args}) AS (kind, id)"
        )
        .groupBy("kind", "id")
        .count()
        .groupBy("kind")
        .agg(
            F.min("id").alias("lowest"),
            F.max("id").alias("highest"),
            expr("min_by(id, struct(-count, id)) AS busiest"),
        )
        .unpivot("kind", None, "request", "id")
        .collect()
    )
