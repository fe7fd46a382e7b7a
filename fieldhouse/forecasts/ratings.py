"""Team ratings adjusted for strength of schedule (Colley's bias-free ranking method, 2002)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.operators.linear_system import MAX_TERMS_PER_TASK, solve_linear_system
from fieldhouse.reports.common import filter_decided_games, unpivot_matchup_sides
from fieldhouse.session import materialize


def team_ratings(
    matchups: DataFrame, tolerance: float = 1e-13, task_limit: int = MAX_TERMS_PER_TASK
) -> DataFrame:
    """Return each team's games, wins and Colley rating. Ratings of connected teams average 0.5.

    The ratings are the solution of a linear system with one equation per team:
    `(2 + games) * rating - sum(opponent ratings) = 1 + wins - games / 2`.
    """
    head_to_head = materialize(
        unpivot_matchup_sides(filter_decided_games(matchups))
        .groupBy("team_id", "opponent_id")
        .agg(expr("count(*) AS games"), expr("count_if(winner_id = team_id) AS wins"))
    )
    team_records = head_to_head.groupBy("team_id").agg(
        expr("sum(games) AS games"), expr("sum(wins) AS wins")
    )
    diagonal_terms = team_records.selectExpr(
        "team_id AS equation",
        "team_id AS unknown",
        "2D + games AS coefficient",
        "1 + wins - games / 2 AS constant",
    )
    off_diagonal_terms = head_to_head.selectExpr(
        "team_id", "opponent_id", "-double(games)", "NULL"
    )
    ratings = solve_linear_system(
        diagonal_terms.union(off_diagonal_terms), tolerance, task_limit
    )
    return team_records.join(ratings.toDF("team_id", "rating"), "team_id")
