"""Test team ratings against a dense solver and evaluate the trained models on held-out data."""

import math
import random
import statistics

import numpy as np
import pytest

from fieldhouse.forecasts.dollars import estimate_dollars
from fieldhouse.forecasts.matchups import win_probabilities
from fieldhouse.forecasts.ratings import team_ratings
from fieldhouse.model.tables import BATTING, MATCHUPS, PITCHING, VALUATIONS
from fieldhouse.queries import reporting
from tests.support.build import table_rows
from tests.support.compare import (
    assert_same_rows,
    collect,
    finite_or_none,
    group_by,
    index_by,
)
from tests.support.fixtures import get_sample_dir


def filter_valid_games(matchups):
    return [
        game
        for game in matchups
        if not game.get("is_bye_week")
        and len({game["team1_id"], game["team2_id"]} - {None}) == 2
        and game["winner_id"] in (game["team1_id"], game["team2_id"])
    ]


def compute_dense_ratings(games):
    teams = sorted({game[side] for game in games for side in ("team1_id", "team2_id")})
    outcomes = np.zeros((len(games), len(teams)))
    for row, game in enumerate(games):
        for side in ("team1_id", "team2_id"):
            outcomes[row, teams.index(game[side])] = (
                1 if game[side] == game["winner_id"] else -1
            )
    ratings = np.linalg.solve(
        2 * np.eye(len(teams)) + outcomes.T @ outcomes, 1 + outcomes.sum(0) / 2
    )
    return [
        {
            "team_id": team,
            "games": int(abs(results).sum()),
            "wins": int((results > 0).sum()),
        }
        | {"rating": float(rating)}
        for team, results, rating in zip(teams, outcomes.T, ratings, strict=True)
    ]


def generate_random_games(team_pairs):
    rng = random.Random(7)
    return [
        {"matchup_id": matchup_id, "season_id": 2026, "period_id": 1 + matchup_id % 8}
        | {"team1_id": a, "team2_id": b, "winner_id": a if wins > 4 else b}
        | {"team1_score": f"{wins}-{9 - wins}-0", "team2_score": f"{9 - wins}-{wins}-0"}
        for matchup_id, (a, b) in enumerate(team_pairs)
        for wins in [rng.randrange(10)]
    ]


def test_team_strength_ratings(spark, data_dir, plain):
    expected = compute_dense_ratings(filter_valid_games(plain.kept("matchups")))
    assert_same_rows(reporting.team_strength_ratings(spark, data_dir), expected)


def test_ratings_match_dense_solver_when_group_exceeds_task_limit(spark):
    large_group_pairs = [(0, team) for team in range(1, 30)] + [(1, 2)] * 40
    games = generate_random_games([*large_group_pairs, (100, 101), (101, 102)])
    ratings_df = team_ratings(table_rows(spark, MATCHUPS, games), task_limit=20)
    assert_same_rows(ratings_df, compute_dense_ratings(games))


def test_dollar_labels_and_splits(spark, data_dir, plain):
    valuations = group_by(
        plain.kept("player_valuations"), "player_id", "valuation_type"
    )
    expected = []
    for role, table in (("hitter", BATTING), ("pitcher", PITCHING)):
        for player_id in plain.current(table.name):
            dollars = {
                finite_or_none(row["total_dollars"])
                for row in valuations[player_id, "current"]
                if (row["primary_position"] in ("SP", "RP")) == (role == "pitcher")
            } - {None}
            split = "unlabeled" if not dollars else "train" if player_id % 5 else "test"
            label = {"split": split, "actual_dollars": max(dollars, default=None)}
            expected.append({"player_id": player_id, "role": role, **label})
    rows = collect(reporting.learn_player_dollars(spark, data_dir))
    assert all(math.isfinite(row.pop("predicted_dollars")) for row in rows)
    assert_same_rows(rows, expected)


def test_dollar_estimates_beat_mean_baseline_on_held_out_players(spark):
    rows = collect(reporting.learn_player_dollars(spark, str(get_sample_dir("sf0.1"))))
    splits = group_by(rows, "role", "split")
    for role in ("hitter", "pitcher"):
        mean = statistics.fmean(row["actual_dollars"] for row in splits[role, "train"])
        held_out = splits[role, "test"]
        model_error = math.hypot(
            *(row["predicted_dollars"] - row["actual_dollars"] for row in held_out)
        )
        assert model_error <= 0.6 * math.hypot(
            *(mean - row["actual_dollars"] for row in held_out)
        )


def test_dollar_estimates_are_finite_with_minimal_training_data(spark):
    stat_row = {"season_id": 2026, "stat_period": "espn_current"}
    valuation_row = {
        "season_id": 2026,
        "valuation_type": "current",
        "primary_position": "C",
    }
    estimates_df = estimate_dollars(
        table_rows(
            spark,
            BATTING,
            [stat_row | {"player_id": n, "HR": math.inf} for n in (1, 2)],
        ),
        table_rows(spark, PITCHING, [stat_row | {"player_id": 3}]),
        table_rows(
            spark, VALUATIONS, [valuation_row | {"player_id": 1, "total_dollars": 8.0}]
        ),
    )
    assert {row.player_id: row.predicted_dollars for row in estimates_df.collect()} == {
        1: 8,
        2: 8,
        3: 0,
    }


def test_every_decided_game_gets_a_probability(spark, data_dir, plain):
    expected = [
        game
        | {"split": "train" if game["period_id"] <= 5 else "test"}
        | {"team1_won": game["winner_id"] == game["team1_id"]}
        for game in filter_valid_games(plain.kept("matchups"))
    ]
    rows = collect(reporting.learn_matchup_winner(spark, data_dir))
    assert all(0 <= row.pop("team1_win_probability") <= 1 for row in rows)
    assert_same_rows(rows, expected)


def test_win_probabilities_beat_chance_baseline_on_held_out_games(spark):
    held_out_df = reporting.learn_matchup_winner(
        spark, str(get_sample_dir("sf0.1"))
    ).filter("split = 'test'")
    assert (
        held_out_df.selectExpr(
            "avg(pow(team1_win_probability - int(team1_won), 2))"
        ).first()[0]
        <= 0.23
    )


def test_win_probabilities_have_no_leakage_from_current_or_future_results(spark):
    games = generate_random_games(
        [(a, b) for a in range(6) for b in range(6) if a != b] * 2
    )
    team2_win_scores = {"team1_score": "0-9-0", "team2_score": "9-0-0"}
    modified_games = [
        (
            game | team2_win_scores | {"winner_id": game["team2_id"]}
            if game["period_id"] >= 7
            else game
        )
        for game in games
    ]
    before, after = (
        index_by(
            collect(win_probabilities(table_rows(spark, MATCHUPS, rows))), "matchup_id"
        )
        for rows in (games, modified_games)
    )
    affected_periods = {
        game["period_id"]
        for matchup_id, game in before.items()
        if game["team1_win_probability"]
        != pytest.approx(after[matchup_id]["team1_win_probability"])
    }
    assert affected_periods == {8}
