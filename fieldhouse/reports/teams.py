"""Fantasy team reports: roster totals, roster value and standings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.functions.numbers import (
    EXACT_TYPE,
    to_decimal_or_fail,
    finite_columns,
    is_finite,
    is_score,
    parse_score,
)
from fieldhouse.functions.sql import literal, literals, quoted
from fieldhouse.model.vocabulary import CURRENT_SCENARIO, PRICE_CATEGORIES
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.sequence import with_group_rank, with_running_totals
from fieldhouse.reports.common import filter_by_period, unpivot_matchup_sides

COUNTING_BATTING = ("AB", "H", "R", "HR", "RBI", "SB")
COUNTING_PITCHING = ("OUTS", "ER", "K", "QS", "SVHD")
_RECORD_COLUMNS = ("wins", "losses", "ties")


def team_totals(slots: DataFrame, batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Sum current counting stats over each team's roster, including bench and injured list."""
    join_key = ["player_id", "season_id"]
    batters_df = filter_by_period(batting).selectExpr(
        *join_key, "1 AS bats", *finite_columns(*COUNTING_BATTING)
    )
    pitchers_df = filter_by_period(pitching).selectExpr(
        *join_key, "1 AS pitches", *finite_columns(*COUNTING_PITCHING)
    )
    return (
        lookup(slots, batters_df.join(pitchers_df, join_key, "full"), join_key, "left")
        .groupBy("team_id", "season_id")
        .agg(
            expr("count(*) AS players"),
            expr("count(bats) AS batters"),
            expr("count(pitches) AS pitchers"),
            *(
                expr(f"sum({stat}) AS {stat}")
                for stat in (*COUNTING_BATTING, *COUNTING_PITCHING)
            ),
        )
    )


def roster_value_at_league_prices(
    assignments: DataFrame,
    details: DataFrame,
    position_summary: DataFrame,
    season: int,
    scenario: str = CURRENT_SCENARIO,
) -> DataFrame:
    """Compute each team's value per category: player z-scores times the league's dollars per z.

    Z-scores are collected into a short array per player and position, and exploded after the joins.
    """
    scenario_filter = f"valuation_type = {literal(scenario)}"
    z_scores_df = (
        details.filter(
            f"season_id = {season} AND {scenario_filter} AND {is_finite('z_score')}"
        )
        .filter(f"stat_category IN ({literals(PRICE_CATEGORIES)})")
        .groupBy("player_id", expr("primary_position AS position"))
        .agg(
            expr(
                f"collect_list(struct(stat_category, {to_decimal_or_fail('z_score')} AS z)) AS z_scores"
            )
        )
    )
    price_entries = ", ".join(
        f"{literal(category)}, {to_decimal_or_fail(quoted(f'dollars_per_z_{category}'))}"
        for category in PRICE_CATEGORIES
    )
    prices_df = position_summary.filter(scenario_filter).selectExpr(
        "league_id", "position", f"map({price_entries}) AS prices"
    )
    return (
        assignments.filter(f"season_id = {season}")
        .transform(lookup, z_scores_df, "player_id")
        .transform(lookup, prices_df, ["league_id", "position"])
        .selectExpr("league_id", "team_id", "player_id", "prices", "inline(z_scores)")
        .withColumn("price", expr("prices[stat_category]"))
        .filter("price IS NOT NULL")
        .groupBy("league_id", "team_id", "stat_category")
        .agg(
            expr("count(DISTINCT player_id) AS players"),
            expr(f"CAST(sum(z) AS {EXACT_TYPE}) AS total_z"),
            expr("sum(z * price) AS dollars"),
        )
    )


def standings_by_period(matchups: DataFrame) -> DataFrame:
    """Compute each team's cumulative category record and rank after each regular-season period."""
    played_filter = " AND ".join(
        f"{is_score(column)} AND {column} RLIKE '[1-9]'"
        for column in ("team1_score", "team2_score")
    )
    regular_season_df = matchups.filter(
        "is_playoff IS NOT TRUE AND is_bye_week IS NOT TRUE"
        f" AND team1_id IS NOT NULL AND team2_id IS NOT NULL AND {played_filter}"
    )
    team_key = ["league_id", "season_id", "team_id"]
    period_totals_df = (
        unpivot_matchup_sides(regular_season_df)
        .withColumn("score", expr(parse_score("score")))
        .groupBy(*team_key, "period_id")
        .agg(*(expr(f"sum(score.{column}) AS {column}") for column in _RECORD_COLUMNS))
    )
    # Use integer arithmetic to guarantee half-up rounding.
    games_expr = "(wins + losses + ties)"
    basis_points_expr = (
        f"((2 * wins + ties) * 10000 + {games_expr}) div (2 * {games_expr})"
    )
    records_df = with_running_totals(
        period_totals_df,
        team_key,
        ["period_id"],
        {column: column for column in _RECORD_COLUMNS},
    )
    records_df = records_df.withColumn(
        "win_percentage", expr(f"CAST(({basis_points_expr}) * 0.0001 AS dec(5,4))")
    )
    period_key = ["league_id", "season_id", "period_id"]
    return with_group_rank(
        records_df, period_key, "win_percentage", "place"
    ).selectExpr(
        *period_key,
        "team_id",
        *_RECORD_COLUMNS,
        "win_percentage",
        "int(place) AS place",
    )
