"""Score rostered players using their league's scoring categories.

Categories are collected into one short list of stat indexes per league, and stats into one array
per player. Each assignment joins to one row of each, which avoids shuffling a row per category.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.functions.numbers import EXACT_TYPE, to_decimal_or_fail, is_finite
from fieldhouse.functions.sql import array_of, literal, literals, quoted
from fieldhouse.model.vocabulary import BATTING_SPEC, CATEGORY_COLUMNS, PITCHING_SPEC
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.sequence import top_n_per_group
from fieldhouse.reports.common import filter_by_period

_SHEETS = {"batting": BATTING_SPEC, "pitching": PITCHING_SPEC}
_PLAYER_SEASON_KEY = ["player_id", "season_id"]


def fantasy_points(
    assignments: DataFrame,
    categories: DataFrame,
    batting: DataFrame,
    pitching: DataFrame,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute each rostered player's points as an exact weighted sum of the league's categories.

    `weights` maps stat names to weights with up to three decimal places; the default weight is 1.
    Reverse categories (lower is better) are subtracted.
    """
    weight_expr = "1"
    if weights:
        cases = " ".join(
            f"WHEN {literal(name)} THEN {value}" for name, value in weights.items()
        )
        weight_expr = f"CASE stat_name {cases} ELSE 1 END"
    signed_weight_expr = f"CAST({weight_expr} * IF(is_reverse, -1, 1) AS decimal(9,3))"
    rules_df = (
        _index_scoring_categories(categories)
        .groupBy("league_id", "stat_index")
        .agg(expr(f"sum({signed_weight_expr}) AS weight"), expr("count(*) AS uses"))
        .groupBy("league_id")
        .agg(expr("collect_list(struct(stat_index, weight, uses)) AS rules"))
    )
    stat_expr = "stats[rule.stat_index]"
    points_expr = f"""aggregate(applied, CAST(0 AS decimal(38,6)),
        (total, rule) -> CAST(total + rule.weight * {to_decimal_or_fail(stat_expr)} AS decimal(38,6)))"""
    return (
        lookup(assignments, rules_df, "league_id", "left")
        .transform(
            lookup, _build_current_stats(batting, pitching), _PLAYER_SEASON_KEY, "left"
        )
        .withColumn("applied", expr(f"filter(rules, rule -> {is_finite(stat_expr)})"))
        .selectExpr(
            "league_id",
            "season_id",
            "player_id",
            "team_id",
            f"CAST(coalesce({points_expr}, 0) AS {EXACT_TYPE}) AS points",
            """int(coalesce(aggregate(applied, 0L, (total, rule) -> total + rule.uses), 0))
                AS categories_scored""",
        )
    )


def stat_leaders(
    assignments: DataFrame,
    categories: DataFrame,
    batting: DataFrame,
    pitching: DataFrame,
    season: int,
    limit: int = 5,
) -> DataFrame:
    """Return the top `limit` rostered players per league and scoring category."""
    ranking_key = ["league_id", "stat_index", "is_reverse"]
    indexed_categories_df = _index_scoring_categories(categories)
    league_categories_df = indexed_categories_df.groupBy("league_id").agg(
        expr("collect_set(struct(stat_index, is_reverse)) AS contests")
    )
    candidates_df = (
        assignments.filter(f"season_id = {season}")
        .transform(lookup, league_categories_df, "league_id")
        .transform(lookup, _build_current_stats(batting, pitching), _PLAYER_SEASON_KEY)
        .selectExpr("league_id", "player_id", "team_id", "stats", "inline(contests)")
        .filter(is_finite("stats[stat_index]"))
        .selectExpr(
            *ranking_key,
            "player_id",
            "team_id",
            f"{to_decimal_or_fail('stats[stat_index]')} AS stat_value",
        )
    )
    best_first = [expr("IF(is_reverse, stat_value, -stat_value)"), "player_id"]
    category_columns = ["league_id", "stat_type", "stat_id", "stat_name"]
    return (
        top_n_per_group(candidates_df, ranking_key, best_first, limit)
        .join(indexed_categories_df, ranking_key)
        .select(*category_columns, "place", "player_id", "team_id", "stat_value")
    )


def _index_scoring_categories(categories: DataFrame) -> DataFrame:
    """Map categories to a `stat_index` in the `_build_current_stats` array; drop unknown stats."""
    known_stats = literals(
        f"{stat_type} {stat}"
        for stat_type, spec in _SHEETS.items()
        for stat in spec.stats
    )
    rename_cases = " ".join(
        f"WHEN {literal(name)} THEN {literal(column)}"
        for name, column in CATEGORY_COLUMNS.items()
    )
    stat_key_expr = (
        f"concat(stat_type, ' ', CASE stat_name {rename_cases} ELSE stat_name END)"
    )
    return categories.selectExpr(
        "league_id",
        "stat_type",
        "stat_id",
        "stat_name",
        "is_reverse IS TRUE AS is_reverse",
        f"int(array_position(array({known_stats}), {stat_key_expr})) - 1 AS stat_index",
    ).filter("stat_index >= 0")


def _build_current_stats(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Build a `stats` array per player and season: all batting stats, then all pitching stats."""
    batting, pitching = (
        filter_by_period(df).selectExpr(
            *_PLAYER_SEASON_KEY, f"{array_of(map(quoted, spec.stats))} {stat_type}"
        )
        for df, (stat_type, spec) in zip(
            (batting, pitching), _SHEETS.items(), strict=True
        )
    )
    padded_arrays = ", ".join(
        f"coalesce({stat_type}, array_repeat(double(NULL), {len(spec.stats)}))"
        for stat_type, spec in _SHEETS.items()
    )
    joined_df = batting.join(pitching, _PLAYER_SEASON_KEY, "full")
    return joined_df.selectExpr(
        *_PLAYER_SEASON_KEY, f"concat({padded_arrays}) AS stats"
    )
