"""Test per-table column pruning of the schedule feed and numbering of its category results."""

from fieldhouse.functions import sql
from fieldhouse.model.tables import MATCHUP_CATEGORIES, MATCHUPS
from fieldhouse.plans.derive import Derivation
from tests.support.build import evaluate_expression, make_feeds


def make_matchup(matchup_id, first=None, second=None, **overrides):
    team_categories = {"team1_categories": first, "team2_categories": second}
    results = {
        key: [{"category": name} for name in names]
        for key, names in team_categories.items()
        if names
    }
    return {
        "matchup_id": matchup_id,
        "team1_id": 1,
        "team2_id": 2,
        **results,
        **overrides,
    }


def test_exclusive_prefix_sums(spark):
    sizes = [[2, 0, 0, 3, 1], [0], [], None]
    expected = [[0, 2, 2, 2, 5], [0], [], None]
    assert (
        evaluate_expression(
            spark, sql.exclusive_prefix_sums("value"), sizes, "array<int>"
        )
        == expected
    )


def test_matchups_scan_prunes_category_results(spark, capsys):
    feeds = make_feeds(
        spark, schedule_feed=[{"matchups": [make_matchup(7, "AB", "C")]}]
    )
    with Derivation(feeds, [MATCHUPS, MATCHUP_CATEGORIES]).parsed_once() as derivation:
        derivation.shredded(MATCHUPS).explain("formatted")
    [read_schema] = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert "winner_id" in read_schema and "categories" not in read_schema


def test_results_are_numbered_consecutively_across_byes_and_empty_matchups(spark):
    matchups = [
        make_matchup(7, "AB", "C"),
        None,
        make_matchup(8),
        make_matchup(9, "D", "E", is_bye_week=True),
    ]
    matchups += [
        make_matchup(10, second="F"),
        make_matchup(11, team1_categories=[None], team2_categories=[]),
    ]
    feeds = make_feeds(
        spark, schedule_feed=[{"matchups": matchups}, {"matchups": []}, {}]
    )
    categories_df = Derivation(feeds, [MATCHUP_CATEGORIES]).shredded(MATCHUP_CATEGORIES)
    assert sorted(
        categories_df.select("place", "matchup_id", "team_id", "category").collect()
    ) == [
        (0, 7, 1, "A"),
        (1, 7, 1, "B"),
        (2, 7, 2, "C"),
        (3, 9, 1, "BYE"),
        (4, 10, 2, "F"),
        (5, 11, 1, None),
    ]
