"""Consistency checks for missing data, conflicts and silent changes from a load or refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.functions.numbers import (
    to_decimal_or_fail,
    finite_or_null,
    is_finite,
    parse_score,
)
from fieldhouse.functions.sql import array_of, literals, quoted, row_of
from fieldhouse.model.vocabulary import BATTING_SPEC, SCENARIOS
from fieldhouse.operators.joins import lookup
from fieldhouse.reports.common import unpivot_matchup_sides
from fieldhouse.session import materialize
from fieldhouse.shredding.documents import LOAD_ORDER_COLUMNS


def scenario_coverage(players: DataFrame, valuations: DataFrame) -> DataFrame:
    """Return players missing an expected valuation scenario, with their unexpected scenarios."""
    expected_scenarios = f"array({literals(sorted(SCENARIOS))})"
    scenarios_df = valuations.groupBy("player_id").agg(
        expr("collect_set(valuation_type) AS present")
    )
    return (
        players.selectExpr("id_espn AS player_id", "name")
        .join(scenarios_df, "player_id", "left")
        .selectExpr(
            "player_id",
            "name",
            f"array_except({expected_scenarios}, coalesce(present, array())) AS missing_scenarios",
            f"sort_array(array_except(coalesce(present, array()), {expected_scenarios})) AS other_scenarios",
        )
        .filter("size(missing_scenarios) > 0")
    )


def contested_players(claims: DataFrame) -> DataFrame:
    """Return players claimed by multiple teams in a league, with the owner and runner-up teams.

    `claims` contains the valid candidate rows for the assignments table, with lineage columns.
    """
    player_keys = ["league_id", "season_id", "player_id"]
    team_claims_df = materialize(
        claims.groupBy(*player_keys, "team_id").agg(
            expr("count(*) AS claims"),
            expr(f"min({row_of(LOAD_ORDER_COLUMNS)}) AS first_claim"),
        )
    )
    contested_df = (
        team_claims_df.groupBy(*player_keys)
        .agg(
            expr("count(*) AS teams"),
            expr("sum(claims) AS claims"),
            expr("min_by(team_id, first_claim) AS owner_team_id"),
        )
        .filter("teams > 1")
    )
    return (
        team_claims_df.drop("claims")
        .transform(lookup, contested_df, player_keys)
        .filter("team_id <> owner_team_id")
        .groupBy(*contested_df.columns)
        .agg(expr("min_by(team_id, first_claim) AS runner_up_team_id"))
    )


def batting_changes(
    existing_df: DataFrame, incoming_df: DataFrame, season: int
) -> DataFrame:
    """Return the batting rows a season refresh would add, remove or change, with the changed stats.

    Stats are compared as exported: rounded to three decimals, with non-finite values as null.
    """
    stat_columns = sorted(BATTING_SPEC.stats)
    join_keys = ["player_id", "stat_period"]

    def select_season_stats(df: DataFrame, alias: str) -> DataFrame:
        return df.filter(f"season_id = {season}").selectExpr(
            *join_keys,
            f"{array_of(map(quoted, stat_columns))} AS {alias}",
            f"{to_decimal_or_fail('HR')} AS {alias}_hr",
        )

    is_unchanged = f"old[i] <=> new[i] OR round({finite_or_null('old[i]')}, 3) <=> round({finite_or_null('new[i]')}, 3)"
    changed_stats_expr = (
        f"filter(array({literals(stat_columns)}), (stat, i) -> NOT ({is_unchanged}))"
    )
    return (
        select_season_stats(existing_df, "old")
        .join(select_season_stats(incoming_df, "new"), join_keys, "full")
        .selectExpr(
            *join_keys,
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type""",
            f"IF(old IS NULL OR new IS NULL, array(), {changed_stats_expr}) AS changed_columns",
            "old_hr",
            "new_hr",
        )
        .filter("change_type <> 'changed' OR size(changed_columns) > 0")
    )


def matchup_score_audit(matchups: DataFrame, categories: DataFrame) -> DataFrame:
    """Return matchup sides whose score string is invalid or does not match the category results.

    Both inputs grow with the schedules, so neither should be broadcast. Without the merge hint,
    Spark would broadcast matchups read directly from a feed, as it estimates one row per document.
    """
    result_counts_df = categories.groupBy("matchup_id", "team_id").agg(
        expr("count_if(result = 'WIN') AS wins"),
        expr("count_if(result = 'LOSS') AS losses"),
        expr("count_if(result = 'TIE') AS ties"),
    )
    problem_expr = f"""CASE {parse_score("score")} = struct(wins, losses, ties)
        WHEN true THEN NULL WHEN false THEN 'mismatch' ELSE 'bad_score' END"""
    return (
        unpivot_matchup_sides(matchups.filter("is_bye_week IS NOT TRUE"))
        .join(result_counts_df.hint("merge"), ["matchup_id", "team_id"])
        .select(
            "matchup_id",
            "side",
            "league_id",
            "team_id",
            "score",
            "wins",
            "losses",
            "ties",
        )
        .withColumn("problem", expr(problem_expr))
        .filter("problem IS NOT NULL")
    )


def games_started_cap_report(matchups: DataFrame, leagues: DataFrame) -> DataFrame:
    """Compare each team's pitcher starts with the league cap and the feed's limit-exceeded flag."""
    caps_df = leagues.selectExpr("league_id", "gsl_max_per_matchup AS cap").filter(
        is_finite("cap")
    )
    return (
        unpivot_matchup_sides(matchups)
        .filter(is_finite("gs_value"))
        .transform(lookup, caps_df, "league_id")
        .groupBy("league_id", "team_id")
        .agg(
            expr("count(*) AS matchups"),
            expr("count_if(gs_value > cap) AS over_cap"),
            expr("sum(greatest(gs_value - cap, 0)) AS excess_starts"),
            expr("count_if(gs_limit_exceeded <> (gs_value > cap)) AS flag_conflicts"),
        )
    )
