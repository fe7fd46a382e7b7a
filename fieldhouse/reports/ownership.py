"""Player ownership reports: ownership rates, reach across leagues and the best free agents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    try_divide,
)

from fieldhouse.functions.numbers import is_finite
from fieldhouse.functions.sql import literal
from fieldhouse.model.vocabulary import CURRENT_SCENARIO
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.sequence import (
    with_group_row_number,
    with_running_totals,
    top_n_per_group,
)
from fieldhouse.session import materialize

# 2^13 buckets give a standard error of about 1.2% in at most 4 KB per player.
_HLL_PRECISION_BITS = 13


def player_ownership(
    players: DataFrame, assignments: DataFrame, season: int
) -> DataFrame:
    """Compute each player's league ownership and draft price statistics, with an exact median.

    Assignments are pre-aggregated by price, so even a widely owned player contributes only one row
    per distinct price.
    """
    season_assignments = materialize(
        assignments.filter(f"season_id = {season}").select(
            "player_id", "league_id", "draft_value"
        )
    )
    price_counts = season_assignments.groupBy("player_id", "draft_value").agg(
        expr("count(*) AS leagues"), expr("count(draft_value) AS bids")
    )
    cumulative_bids = with_running_totals(
        price_counts, ["player_id"], ["draft_value"], {"through": "bids"}
    )
    totals = cumulative_bids.groupBy("player_id").agg(
        expr("sum(leagues) AS leagues_owned"),
        expr("sum(bids) AS all_bids"),
        expr("try_divide(sum(draft_value * bids), sum(bids)) AS mean_draft_value"),
        expr("max(draft_value) AS max_draft_value"),
    )
    medians = (
        lookup(cumulative_bids, totals, "player_id")
        .filter(
            "bids > 0 AND 2 * through >= all_bids AND 2 * (through - bids) <= all_bids"
        )
        .groupBy("player_id")
        .agg(expr("avg(draft_value) AS median_draft_value"))
    )
    league_count = season_assignments.agg(count_distinct("league_id")).scalar()
    return (
        players.selectExpr("id_espn AS player_id", "name")
        .join(totals, "player_id", "left")
        .join(medians, "player_id", "left")
        .fillna(0, ["leagues_owned"])
        .select(
            "player_id",
            "name",
            "leagues_owned",
            try_divide("leagues_owned", league_count).alias("owned_share"),
            "mean_draft_value",
            "median_draft_value",
            "max_draft_value",
        )
    )


def player_reach(slots: DataFrame, teams: DataFrame) -> DataFrame:
    """Estimate the number of distinct leagues and owners per player using HyperLogLog."""
    owners = teams.filter("primary_owner IS NOT NULL").selectExpr(
        "team_id", "xxhash64(primary_owner) AS owner"
    )
    return (
        lookup(slots, owners, "team_id", "left")
        .groupBy("player_id")
        .agg(
            expr("count(*) AS slots"),
            *(
                hll_sketch_estimate(hll_sketch_agg(column, _HLL_PRECISION_BITS)).alias(
                    name
                )
                for name, column in (
                    ("approx_leagues", "league_id"),
                    ("approx_owners", "owner"),
                )
            ),
        )
    )


def best_free_agents(
    leagues: DataFrame,
    assignments: DataFrame,
    players: DataFrame,
    valuations: DataFrame,
    season: int,
    limit: int = 3,
) -> DataFrame:
    """Return the `limit` most valuable unowned players per league and position.

    Players are ranked once per position, not per league. A league's best free agents are either
    in the top `limit` or at most `limit` ranks below a player it owns, so only those ranks are
    checked. The cost scales with the assignment count and output size, and the result is exact.
    """
    candidates = (
        valuations.filter(
            f"season_id = {season} AND valuation_type = {literal(CURRENT_SCENARIO)}"
        )
        .filter(is_finite("total_dollars"))
        .join(players.selectExpr("id_espn AS player_id", "name"), "player_id")
        .select("primary_position", "player_id", "name", "total_dollars")
    )
    order_by = [desc("total_dollars"), "player_id"]
    ranked = materialize(
        with_group_row_number(candidates, ["primary_position"], order_by, "rank")
    )

    group_keys = ["league_id", "primary_position"]
    league_ids = leagues.select("league_id")
    owned_ranks = (
        assignments.filter(f"season_id = {season}")
        .transform(lookup, league_ids, "league_id", "left_semi")
        .transform(lookup, ranked, "player_id")
        .select(*group_keys, "rank")
    )
    sentinel_ranks = _build_league_position_pairs(league_ids, ranked).selectExpr(
        *group_keys, "0L AS rank"
    )
    unowned_ranks = (
        owned_ranks.union(sentinel_ranks)
        .selectExpr("*", f"explode(sequence(0, {limit})) AS behind")
        .groupBy(*group_keys, expr("rank + behind AS rank"))
        .agg(expr("min(behind) > 0 AS is_free"))
        .filter("is_free")
    )
    return (
        top_n_per_group(unowned_ranks, group_keys, ["rank"], limit)
        .transform(lookup, ranked, ["primary_position", "rank"])
        .select(*group_keys, "place", "player_id", "name", "total_dollars")
    )


def _build_league_position_pairs(league_ids: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the cross product of leagues and the positions that have a ranked player."""
    positions = ranked.filter("rank = 1").agg(collect_list("primary_position")).scalar()
    league_positions = league_ids.withColumn("positions", positions)
    return league_positions.selectExpr(
        "league_id", "explode(positions) AS primary_position"
    )
