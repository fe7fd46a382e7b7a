"""Predict dollar values from current stats, including for players without a valuation."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fieldhouse.functions.numbers import finite_or_null, is_finite
from fieldhouse.functions.sql import array_of, literal, literals, quoted
from fieldhouse.model.vocabulary import (
    BATTING_SPEC,
    CURRENT_SCENARIO,
    PITCHER_POSITIONS,
    PITCHING_SPEC,
    StatSpec,
)
from fieldhouse.operators.frames import union_all
from fieldhouse.reports.common import filter_by_period, filter_by_season
from fieldhouse.session import concurrent_jobs, materialize

_HOLDOUT_MODULUS = 5
_RIDGE_PENALTY = 0.3
# Minimum fraction of training rows that must have a stat for it to be used as a feature.
_MIN_COVERAGE = 0.2
_CLIP_QUANTILE = 0.01


def estimate_dollars(
    batting: DataFrame,
    pitching: DataFrame,
    valuations: DataFrame,
    season: int | None = None,
) -> DataFrame:
    """Return actual and predicted dollars per current stat line, using one ridge model per role.

    One in five players is held out as the `test` split. Stats are the only features, and all
    parameters, including imputation values and clipping bounds, are fitted on the `train` split.
    """
    role_expr = f"IF(primary_position IN ({literals(PITCHER_POSITIONS)}), 'pitcher', 'hitter') AS role"
    labels_df = (
        valuations.filter(f"valuation_type = {literal(CURRENT_SCENARIO)}")
        .groupBy("player_id", "season_id", expr(role_expr))
        .agg(expr(f"max({finite_or_null('total_dollars')}) AS actual_dollars"))
    )
    split_expr = f"""CASE WHEN actual_dollars IS NULL THEN 'unlabeled'
        WHEN player_id % {_HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"""
    examples = materialize(
        _select_stat_lines(filter_by_season(batting, season), BATTING_SPEC, "hitter")
        .union(
            _select_stat_lines(
                filter_by_season(pitching, season), PITCHING_SPEC, "pitcher"
            )
        )
        .join(labels_df, ["player_id", "season_id", "role"], "left")
        .selectExpr(
            "player_id", "role", f"{split_expr} AS split", "actual_dollars", "stats"
        )
    )
    with concurrent_jobs(examples.sparkSession) as submit:
        futures = [
            submit(_fit_and_predict, examples.filter(f"role = '{role}'"))
            for role in ("hitter", "pitcher")
        ]
    return union_all(future.result() for future in futures).drop("stats")


def _select_stat_lines(stats_df: DataFrame, spec: StatSpec, role: str) -> DataFrame:
    stats_expr = f"transform({array_of(map(quoted, spec.stats))}, value -> {finite_or_null('value')})"
    return filter_by_period(stats_df).selectExpr(
        "player_id", "season_id", f"{literal(role)} AS role", f"{stats_expr} AS stats"
    )


def _fit_and_predict(examples: DataFrame) -> DataFrame:
    train_df = examples.filter("split = 'train'")
    row_count, mean_dollars = train_df.selectExpr(
        "count(*)", "coalesce(avg(actual_dollars), 0)"
    ).first()
    feature_exprs = _build_feature_exprs(train_df, row_count)
    if not feature_exprs:
        return examples.withColumn("predicted_dollars", lit(mean_dollars))
    estimator = LinearRegression(
        labelCol="actual_dollars", regParam=_RIDGE_PENALTY, solver="normal"
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(expr(array_of(feature_exprs))))
    )
    weighted_terms = (
        f"{float(weight)!r}D * {feature}"
        for weight, feature in zip(model.coefficients, feature_exprs, strict=True)
    )
    prediction_expr = " + ".join([f"{model.intercept!r}D", *weighted_terms])
    return examples.withColumn("predicted_dollars", expr(prediction_expr))


def _build_feature_exprs(train_df: DataFrame, row_count: int) -> list[str]:
    """Build one SQL expression per usable stat, with median imputation and outlier clipping."""
    quantiles_expr = (
        f"percentile_approx(value, array({_CLIP_QUANTILE}, 0.5, {1 - _CLIP_QUANTILE}))"
    )
    stat_profiles = (
        train_df.selectExpr("posexplode(stats) AS (position, value)")
        .filter(is_finite("value"))
        .groupBy("position")
        .agg(expr(f"{quantiles_expr} AS quantiles"), expr("count(*) AS filled"))
        .filter(
            f"filled >= {_MIN_COVERAGE * row_count} AND quantiles[0] < quantiles[2]"
        )
        .collect()
    )
    return [
        f"least(greatest(coalesce(stats[{position}], {median!r}D), {low!r}D), {high!r}D)"
        for position, (low, median, high), _ in sorted(stat_profiles)
    ]
