"""Roster history: one snapshot per file, and the moves between consecutive snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.functions.numbers import try_round_to_integer
from fieldhouse.functions.sql import row_of
from fieldhouse.model.tables import ROSTER_SLOTS
from fieldhouse.operators.conflicts import keep_first_per_key
from fieldhouse.operators.conform import IS_VALID
from fieldhouse.operators.sequence import with_global_row_number
from fieldhouse.plans.derive import Derivation
from fieldhouse.sources.feeds import ROSTER_FEED

TEAM_SEASON_KEY = ["team_id", "season_id"]


def get_roster_snapshots(derivation: Derivation) -> DataFrame:
    """Return one row per readable roster file with a non-null team, league and season."""
    season_sql = f"{try_round_to_integer('season_id')} AS season_id"
    return (
        derivation.documents[ROSTER_FEED]
        .selectExpr("team_id", season_sql, "league_id", "delivery_id", "fetched_at")
        .dropna()
    )


def build_lineups(derivation: Derivation, columns: Sequence[str]) -> DataFrame:
    """Collect each delivery's valid, deduplicated rows into `slots`, as if it were loaded alone."""
    valid_slots = (
        derivation.checked(ROSTER_SLOTS).filter(IS_VALID).repartition("delivery_id")
    )
    deduped = keep_first_per_key(valid_slots, ["delivery_id", "player_id"], ["place"])
    return deduped.groupBy("delivery_id").agg(
        expr(f"collect_list({row_of(columns)}) AS slots")
    )


def roster_moves(derivation: Derivation) -> DataFrame:
    """Return the adds, drops and lineup moves between each team's consecutive snapshots.

    Snapshots are ordered by fetch time, so late-arriving files are sequenced correctly. They are
    paired with a self-join on row number rather than a window, which scales to any number of
    snapshots per team.
    """
    order_by = [*TEAM_SEASON_KEY, "fetched_at", "delivery_id"]
    snapshots = with_global_row_number(
        get_roster_snapshots(derivation), order_by, "number"
    )
    previous = snapshots.selectExpr(
        *TEAM_SEASON_KEY, "number + 1 AS number", "delivery_id AS previous"
    )
    lineups = build_lineups(derivation, ["player_id", "lineup_slot"])
    changes_sql = """map_values(map_zip_with(
        map_from_entries(coalesce(before, slice(after, 1, 0))),
        map_from_entries(coalesce(after, slice(before, 1, 0))),
        (player_id, from_slot, to_slot) -> struct(player_id, from_slot, to_slot)))"""
    return (
        snapshots.join(previous, [*TEAM_SEASON_KEY, "number"])
        .join(lineups.toDF("previous", "before"), "previous", "left")
        .join(lineups.toDF("delivery_id", "after"), "delivery_id", "left")
        .selectExpr(
            *TEAM_SEASON_KEY, "delivery_id", "fetched_at", f"inline({changes_sql})"
        )
        .filter("NOT from_slot <=> to_slot")
        .selectExpr(
            *TEAM_SEASON_KEY,
            "delivery_id",
            "fetched_at",
            "player_id",
            """CASE WHEN from_slot IS NULL THEN 'add' WHEN to_slot IS NULL THEN 'drop'
                ELSE 'move' END AS move_type""",
            "from_slot",
            "to_slot",
        )
    )
