"""Flat player reports: ages, current stats, averages and projections.

Each covers one season, by default the latest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.functions import json
from fieldhouse.functions.dates import age_on
from fieldhouse.functions.numbers import to_decimal_or_fail, finite_columns, is_finite
from fieldhouse.functions.sql import array_of, literal, literals, struct_of
from fieldhouse.operators.export_types import serialize_nested_columns
from fieldhouse.reports.common import filter_by_period, filter_by_season

AVERAGED_BATTING = ("HR", "RBI", "SB", "AVG", "OBP", "SLG")
AVERAGED_PITCHING = ("K", "ERA", "WHIP")
PROJECTED_BATTING = ("HR", "R", "RBI", "SB", "AVG")
PROJECTED_PITCHING = ("IP", "K", "ERA", "WHIP")
_FORECAST_PERIODS = ("preseason", "updated")


def player_ages(players: DataFrame, as_of: date) -> DataFrame:
    """Return each player's age in whole years as of the given date."""
    age_sql = age_on("date_of_birth", as_of)
    return players.selectExpr("id_espn", "name", "date_of_birth", f"{age_sql} AS age")


def player_current_stats(
    players: DataFrame,
    batting: DataFrame,
    valuations: DataFrame,
    season: int | None = None,
) -> DataFrame:
    """Return players with current batting stats: one row per valuation, or one if there is none."""
    current_batting = filter_by_period(filter_by_season(batting, season)).selectExpr(
        "player_id AS id_espn", *finite_columns("AVG", "HR", "RBI", "SB")
    )
    season_valuations = filter_by_season(valuations, season).selectExpr(
        "player_id AS id_espn",
        "valuation_type",
        "primary_position AS valuation_position",
        *finite_columns("total_dollars"),
        "tier",
    )
    return (
        players.select("id_espn", "name", "primary_position", "pro_team")
        .join(current_batting, "id_espn", "left")
        .join(season_valuations, "id_espn", "left")
    )


def position_averages(
    players: DataFrame,
    batting: DataFrame,
    pitching: DataFrame,
    season: int | None = None,
) -> DataFrame:
    """Compute the unweighted mean of the main stats per primary position and stat period.

    Values are summed as exact decimals, matching the export, so the result does not depend on
    partitioning.
    """
    stat_values = _select_stat_values(
        filter_by_season(batting, season), AVERAGED_BATTING
    ).union(_select_stat_values(filter_by_season(pitching, season), AVERAGED_PITCHING))
    sum_sql = f"sum({to_decimal_or_fail('value', 'decimal(38,3)')})"
    return (
        stat_values.join(
            players.selectExpr("id_espn AS player_id", "primary_position"), "player_id"
        )
        .selectExpr("primary_position", "stat_period", "inline(stats)")
        .filter(is_finite("value"))
        .groupBy("primary_position", "stat_period", "stat")
        .agg(
            expr("count(*) AS players"),
            expr(f"double({sum_sql}) / count(*) AS mean_value"),
        )
    )


def projection_accuracy(
    projections: DataFrame,
    batting: DataFrame,
    pitching: DataFrame,
    season: int | None = None,
) -> DataFrame:
    """Compute the MAE and RMSE of preseason and updated projections against actual season stats."""
    hitters = _select_stat_values(filter_by_period(batting), PROJECTED_BATTING)
    pitchers = _select_stat_values(filter_by_period(pitching), PROJECTED_PITCHING)
    actuals = hitters.selectExpr("*", "'hitter' AS player_type").union(
        pitchers.selectExpr("*", "'pitcher'")
    )
    forecasts = (
        filter_by_season(projections, season)
        .filter(
            f"projection_source = 'fangraphs' AND projection_period IN ({literals(_FORECAST_PERIODS)})"
        )
        .withColumn("blob", expr("try_parse_json(projections)"))
    )
    when_clauses = " ".join(
        f"WHEN {literal(stat)} THEN {json.number_at('blob', f'$.{stat}')}"
        for stat in (*PROJECTED_BATTING, *PROJECTED_PITCHING)
    )
    return (
        forecasts.join(actuals, ["player_id", "season_id", "player_type"])
        .selectExpr("projection_period", "player_type", "blob", "inline(stats)")
        .withColumn("projected", expr(f"CASE stat {when_clauses} END"))
        .filter(f"{is_finite('value')} AND {is_finite('projected')}")
        .groupBy("projection_period", "player_type", "stat")
        .agg(
            expr("count(*) AS players"),
            expr("avg(projected) AS mean_projected"),
            expr("avg(value) AS mean_actual"),
            expr("avg(abs(projected - value)) AS mean_abs_error"),
            expr("sqrt(avg(pow(projected - value, 2))) AS rmse"),
        )
    )


def json_fields(
    players: DataFrame, projections: DataFrame, season: int | None = None
) -> DataFrame:
    """Extract typed fields from the JSON columns of loaded or exported players and projections."""
    player_fields = serialize_nested_columns(
        players.select("id_espn", "eligible_slots", "birth_place")
    )
    player_fields = player_fields.selectExpr(
        "id_espn AS player_id",
        f"{json.text_at('try_parse_json(eligible_slots)', '$[0]')} AS first_slot",
        "json_array_length(eligible_slots) AS slot_count",
        f"{json.text_at('try_parse_json(birth_place)', '$.country')} AS birth_country",
    )
    projections = filter_by_season(projections, season)
    projection_fields = projections.withColumn(
        "blob", expr("try_parse_json(projections)")
    ).selectExpr(
        "player_id",
        "projection_source",
        "projection_period",
        "player_type",
        """CASE left(projections, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array' ELSE 'other' END
            AS json_kind""",
        """coalesce(array_size(json_object_keys(projections)), json_array_length(projections))
            AS entries""",
        f"{json.number_at('blob', '$.HR')} AS projected_hr",
        f"{json.number_at('blob', '$.heart.runs')} AS heart_runs",
        f"{json.text_at('blob', '$[0].pitch')} AS first_pitch",
    )
    return projection_fields.join(player_fields, "player_id", "left")


def _select_stat_values(df: DataFrame, stat_names: Sequence[str]) -> DataFrame:
    pairs_sql = array_of(
        struct_of({"stat": literal(stat), "value": stat}) for stat in stat_names
    )
    return df.selectExpr(
        "player_id", "season_id", "stat_period", f"{pairs_sql} AS stats"
    )
