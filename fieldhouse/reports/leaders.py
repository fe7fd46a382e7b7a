"""Leaderboards and rankings. Ties are broken by lowest id; the season defaults to the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_first, desc_nulls_last

from fieldhouse.functions.numbers import (
    finite_or_null,
    finite_columns,
    is_finite,
    try_decimal,
)
from fieldhouse.model.vocabulary import CURRENT_PERIOD
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.sequence import (
    with_global_row_number,
    with_group_row_number,
    with_group_rank,
    top_n_rows,
)
from fieldhouse.reports.common import filter_by_period, filter_by_season
from fieldhouse.session import materialize


def top_home_run_hitters(
    players: DataFrame,
    batting: DataFrame,
    season: int | None = None,
    period: str = CURRENT_PERIOD,
    limit: int = 5,
) -> DataFrame:
    """Return the top `limit` hitters by home runs."""
    stats = _join_stats_with_players(players, batting, season, period).filter(
        is_finite("HR")
    )
    hitters = stats.selectExpr(
        "id_espn",
        "name",
        "HR",
        f"{try_decimal('AVG', 'decimal(4,3)')} AS AVG",
        *finite_columns("RBI"),
    )
    return top_n_rows(hitters, [desc("HR"), "id_espn"], limit).select(
        "place", *hitters.columns
    )


def top_strikeout_pitchers(
    players: DataFrame,
    pitching: DataFrame,
    season: int | None = None,
    period: str = CURRENT_PERIOD,
    limit: int = 5,
) -> DataFrame:
    """Return the top `limit` pitchers by strikeouts."""
    stats = _join_stats_with_players(players, pitching, season, period).filter(
        is_finite("K")
    )
    rate_exprs = (
        f"{try_decimal(rate, 'decimal(4,2)')} AS {rate}" for rate in ("ERA", "WHIP")
    )
    pitchers = stats.selectExpr("id_espn", "name", "K", *rate_exprs)
    return top_n_rows(pitchers, [desc("K"), "id_espn"], limit).select(
        "place", *pitchers.columns
    )


def top_teams(teams: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` teams by win percentage across all leagues."""
    order_by = [desc_nulls_last("win_percentage"), "team_id"]
    return top_n_rows(teams.filter("wins IS NOT NULL"), order_by, limit).selectExpr(
        "place",
        "team_id",
        "team_name",
        "wins",
        "losses",
        f"{try_decimal('win_percentage', 'decimal(5,3)')} AS win_percentage",
    )


def hitters_over_threshold(
    players: DataFrame,
    batting: DataFrame,
    season: int | None = None,
    hr_threshold: float = 30,
    period: str = CURRENT_PERIOD,
    limit: int | None = None,
) -> DataFrame:
    """Rank the hitters with more than `hr_threshold` home runs, highest total first."""
    hitters = (
        _join_stats_with_players(players, batting, season, period)
        .filter(f"{finite_or_null('HR')} > {hr_threshold}")
        .selectExpr(
            "id_espn", "name", "primary_position", "HR", *finite_columns("AVG", "RBI")
        )
    )
    order_by = [desc("HR"), "id_espn"]
    top_hitters = hitters if limit is None else hitters.orderBy(*order_by).limit(limit)
    ranked = with_global_row_number(top_hitters, order_by, "place")
    return ranked.select("place", *hitters.columns)


def league_standings(teams: DataFrame, league_id: int | None = None) -> DataFrame:
    """Rank teams by win percentage, nulls first, within each league or only in `league_id`."""
    teams = teams if league_id is None else teams.filter(col("league_id") == league_id)
    columns = [
        "team_id",
        "team_name",
        "wins",
        "losses",
        "ties",
        "win_percentage",
        "games_back",
    ]
    order_by = [desc_nulls_first("win_percentage"), "team_id"]
    ranked = with_group_row_number(
        teams.select("league_id", *columns), ["league_id"], order_by, "place"
    )
    return ranked.selectExpr("league_id", "int(place) AS place", *columns)


def positional_rankings(players: DataFrame, valuations: DataFrame) -> DataFrame:
    """Rank valuations by dollar value within each season, scenario and position."""
    group_keys = ["season_id", "valuation_type", "primary_position"]
    dollar_values = materialize(
        valuations.selectExpr(
            *group_keys, "player_id", *finite_columns("total_dollars")
        )
    )
    return (
        with_group_rank(dollar_values, group_keys, "total_dollars", "rank")
        .transform(
            lookup,
            players.selectExpr("id_espn AS player_id", "name"),
            "player_id",
            "left",
        )
        .selectExpr(
            *group_keys,
            "player_id",
            "name",
            "total_dollars",
            "int(rank) AS position_rank",
        )
    )


def _join_stats_with_players(
    players: DataFrame, stats: DataFrame, season: int | None, period: str
) -> DataFrame:
    period_stats = filter_by_period(
        filter_by_season(stats, season), period
    ).withColumnRenamed("player_id", "id_espn")
    return period_stats.join(
        players.select("id_espn", "name", "primary_position"), "id_espn"
    )
