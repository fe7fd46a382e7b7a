"""Predict matchup win probabilities from both teams' results in earlier periods."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from fieldhouse.functions.numbers import parse_score
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.sequence import with_running_totals
from fieldhouse.reports.common import filter_decided_games, unpivot_matchup_sides
from fieldhouse.session import materialize

# Pseudocount added to each team's category wins and losses to smooth small samples.
_PRIOR_CATEGORIES = 10
_RIDGE_PENALTY = 0.001


def win_probabilities(matchups: DataFrame, last_training_period: int = 5) -> DataFrame:
    """Return the pre-game probability that team 1 wins, for each decided game.

    A team's form is its log-odds of winning a category in strictly earlier periods. A logistic
    regression on the difference in form is fitted to the games through `last_training_period`.
    """
    matchups = materialize(matchups)
    form_df = _compute_prior_form(matchups)
    period_keys = ["season_id", "period_id"]
    games_df = materialize(
        filter_decided_games(matchups)
        .transform(
            lookup,
            form_df.toDF("team1_id", *period_keys, "team1_form"),
            ["team1_id", *period_keys],
        )
        .transform(
            lookup,
            form_df.toDF("team2_id", *period_keys, "team2_form"),
            ["team2_id", *period_keys],
        )
        .selectExpr(
            "matchup_id",
            "period_id",
            f"IF(period_id <= {last_training_period}, 'train', 'test') AS split",
            "winner_id = team1_id AS team1_won",
            "team1_form - team2_form AS edge",
        )
    )
    slope = _fit_slope(games_df.filter("split = 'train'"))
    probability_expr = f"1 / (1 + exp({-slope!r}D * edge))"
    return games_df.withColumn("team1_win_probability", expr(probability_expr)).drop(
        "edge"
    )


def _compute_prior_form(matchups: DataFrame) -> DataFrame:
    team_keys = ["team_id", "season_id"]
    period_totals_df = (
        unpivot_matchup_sides(matchups)
        .withColumn("score", expr(f"IF(is_bye_week, NULL, {parse_score('score')})"))
        .groupBy(*team_keys, "period_id")
        .agg(
            expr("coalesce(sum(score.wins + score.ties / 2), 0) AS won"),
            expr("coalesce(sum(score.losses + score.ties / 2), 0) AS lost"),
        )
    )
    running_totals_df = with_running_totals(
        period_totals_df,
        team_keys,
        ["period_id"],
        {"all_won": "won", "all_lost": "lost"},
    )
    odds_expr = f"(all_won - won + {_PRIOR_CATEGORIES}) / (all_lost - lost + {_PRIOR_CATEGORIES})"
    return running_totals_df.selectExpr(
        *team_keys, "period_id", f"ln({odds_expr}) AS form"
    )


def _fit_slope(train_df: DataFrame) -> float:
    """Fit the logistic regression slope, mirroring each game to avoid bias from team order."""
    if train_df.filter("edge <> 0").isEmpty():
        return 0.0
    examples = train_df.selectExpr(
        "stack(2, edge, double(team1_won), -edge, double(NOT team1_won)) AS (edge, label)"
    ).withColumn("features", array_to_vector(array("edge")))
    estimator = LogisticRegression(
        fitIntercept=False, regParam=_RIDGE_PENALTY, tol=1e-4
    )
    return float(estimator.fit(examples).coefficients[0])
