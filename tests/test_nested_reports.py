"""Tests that compare nested reports with expected documents built in plain Python."""

from itertools import batched

import pytest

from fieldhouse.queries import reporting
from tests.support.compare import (
    assert_same_rows,
    finite_or_none,
    group_by,
    index_by,
    select_columns,
)
from tests.support.plain_load import get_nested_value


def sort_and_select(rows, columns, order_by):
    sorted_rows = sorted(
        rows, key=lambda row: tuple(select_columns(row, order_by).values())
    )
    return [select_columns(row, columns) for row in sorted_rows]


@pytest.fixture(scope="module")
def cards(plain):
    batting_lines = plain.current("player_stats_batting")
    valuations = [
        row | {"total_dollars": finite_or_none(row["total_dollars"])}
        for row in plain.kept("player_valuations")
    ]
    by_player = group_by(valuations, "player_id")
    order_by = "valuation_type primary_position"
    return {
        player_id: player
        | {
            "batting": [
                {
                    stat: finite_or_none(line[stat])
                    for stat in ("AVG", "HR", "RBI", "SB")
                }
                for line in filter(None, [batting_lines.get(player_id)])
            ],
            "valuations": sort_and_select(
                by_player[player_id], f"{order_by} total_dollars tier", order_by
            ),
        }
        for player_id, player in plain.players.items()
    }


@pytest.fixture(scope="module")
def rostered_by(plain):
    teams = index_by(plain.kept("teams"), "team_id")
    slots = [
        slot | {"team_name": get_nested_value(teams, slot["team_id"], "team_name")}
        for slot in plain.kept("roster_slots")
    ]
    return {
        player_id: sort_and_select(
            rows, "team_id season_id team_name", "team_id season_id"
        )
        for player_id, rows in group_by(slots, "player_id").items()
    }


def test_player_profiles(spark, data_dir, cards, rostered_by):
    expected = [
        card | {"roster_slots": rostered_by.get(player_id, [])}
        for player_id, card in cards.items()
    ]
    assert_same_rows(reporting.player_profiles(spark, data_dir), expected, width=7)


def test_player_roster_pages(spark, data_dir, rostered_by):
    expected = [
        {"player_id": player_id, "page": page, "roster_slots": list(page_slots)}
        for player_id, slots in rostered_by.items()
        for page, page_slots in enumerate(batched(slots, 7), start=1)
    ]
    assert_same_rows(
        reporting.player_roster_pages(spark, data_dir, page_size=7), expected
    )


def test_players_by_pro_team(spark, data_dir, cards):
    expected = [
        card
        for pro_team, players in group_by(cards.values(), "pro_team").items()
        for card in sorted(players, key=lambda card: card["id_espn"])[:10]
        if pro_team is not None
    ]
    assert_same_rows(reporting.players_by_pro_team(spark, data_dir), expected, width=6)


def test_top_hitters_nested(spark, data_dir, plain, cards):
    batting_lines = group_by(plain.kept("player_stats_batting"), "player_id")
    qualified = [
        card
        | {
            "max_hr": max(
                finite_or_none(line["HR"]) or 0 for line in batting_lines[player_id]
            )
        }
        for player_id, card in cards.items()
        if any((line["HR"] or 0) > 30 for line in card["batting"])
    ]
    qualified.sort(key=lambda card: (-card["max_hr"], card["id_espn"]))
    expected = [
        card | {"place": rank} for rank, card in enumerate(qualified[:10], start=1)
    ]
    assert_same_rows(reporting.top_hitters_nested(spark, data_dir), expected, width=8)


def test_team_rosters(spark, data_dir, plain, cards):
    players = {
        player_id: select_columns(card, "name primary_position")
        | {"batting": [select_columns(line, "AVG HR RBI") for line in card["batting"]]}
        for player_id, card in cards.items()
    }
    slots = [
        slot | {"player": players.get(slot["player_id"])}
        for slot in plain.kept("roster_slots")
    ]
    by_team = group_by(slots, "team_id")
    order_by = "player_id season_id"
    expected = [
        team
        | {
            "roster_slots": sort_and_select(
                by_team[team["team_id"]], f"{order_by} lineup_slot player", order_by
            )
        }
        for team in plain.kept("teams")
    ]
    assert_same_rows(reporting.team_rosters(spark, data_dir), expected, width=6)


def test_league_overview(spark, data_dir, plain):
    teams, categories, matchups = (
        group_by(plain.kept(name), "league_id")
        for name in ("teams", "league_scoring_categories", "matchups")
    )
    expected = []
    order_by = "stat_type sort_order stat_id"
    for league_id, league in index_by(plain.kept("leagues"), "league_id").items():
        nested_fields = {
            "teams": sort_and_select(teams[league_id], "team_id team_name", "team_id"),
            "scoring_categories": sort_and_select(
                categories[league_id], f"{order_by} stat_name is_reverse", order_by
            ),
            "periods": [
                {
                    "period_id": period_id,
                    "matchup_ids": sorted(row["matchup_id"] for row in rows),
                }
                for period_id, rows in sorted(
                    group_by(matchups[league_id], "period_id").items()
                )
            ],
        }
        expected.append(league | nested_fields)
    assert_same_rows(reporting.league_overview(spark, data_dir), expected, width=6)


def test_team_matchup_tree(spark, data_dir, plain):
    leagues = {
        row["league_id"]: select_columns(row, "league_id league_name")
        for row in plain.kept("leagues")
    }
    matchups = plain.kept("matchups")
    order_by = "period_id matchup_id"
    wins_by_team = group_by(matchups, "winner_id")
    matchups_by_side = {
        f"as_{side}": group_by(
            (
                row | {"opponent_id": row[opponent_col], "score": row[f"{side}_score"]}
                for row in matchups
            ),
            f"{side}_id",
        )
        for side, opponent_col in (("team1", "team2_id"), ("team2", "team1_id"))
    }
    expected = [
        team
        | {
            "league": leagues.get(team["league_id"]),
            "as_winner": sort_and_select(wins_by_team[team_id], order_by, order_by),
        }
        | {
            name: sort_and_select(
                by_team[team_id], f"{order_by} opponent_id score", order_by
            )
            for name, by_team in matchups_by_side.items()
        }
        for team_id, team in index_by(plain.kept("teams"), "team_id").items()
    ]
    assert_same_rows(reporting.team_matchup_tree(spark, data_dir), expected, width=6)


def test_filters_ordering_and_limits_apply_at_every_nesting_level(
    spark, data_dir, plain, cards
):
    def get_top_n(rows, column, tie_breaker, limit):
        sorted_rows = sorted(
            rows, key=lambda row: tuple(select_columns(row, tie_breaker).values())
        )
        return sorted(
            sorted_rows, key=lambda row: (row[column] is None, -(row[column] or 0))
        )[:limit]

    sluggers = {
        player_id: select_columns(card, "id_espn name batting")
        for player_id, card in cards.items()
        if any((line["HR"] or 0) >= 10 for line in card["batting"])
    }
    slots_by_team = group_by(
        (
            slot | {"player": sluggers[slot["player_id"]]}
            for slot in plain.kept("roster_slots")
            if slot["player_id"] in sluggers
        ),
        "team_id",
    )
    wins_by_team = group_by(plain.kept("matchups"), "winner_id")

    def build_team_summary(team):
        latest_wins = get_top_n(
            wins_by_team[team["team_id"]], "period_id", "matchup_id", 2
        )
        top_slots = get_top_n(
            slots_by_team[team["team_id"]], "keeper_value", "player_id season_id", 3
        )
        return select_columns(team, "team_id team_name win_percentage") | {
            "latest_wins": [
                select_columns(matchup, "period_id matchup_id")
                for matchup in latest_wins
            ],
            "sluggers": [
                select_columns(slot, "lineup_slot keeper_value player")
                for slot in top_slots
            ],
        }

    eligible_teams = [
        team for team in plain.kept("teams") if team["win_percentage"] is not None
    ]
    top_teams = {
        league_id: [
            build_team_summary(team)
            for team in get_top_n(teams, "win_percentage", "team_id", 3)
        ]
        for league_id, teams in group_by(eligible_teams, "league_id").items()
    }
    expected = [
        row | {"best_teams": top_teams.get(row["league_id"], [])}
        for row in plain.kept("leagues")
    ]
    assert_same_rows(
        reporting.nested_relationship_query(spark, data_dir), expected, width=3
    )


def test_league_overview_pages_include_all_teams_and_matchups_in_order(
    spark, dataset, plain
):
    pages_df = reporting.league_overview_pages(
        spark, dataset.warehouse.root.uri, page_size=7
    )
    rows = pages_df.sort("league_id", "page").collect()
    for name, columns in (
        ("teams", "team_id team_name"),
        ("matchups", "period_id matchup_id"),
    ):
        actual = [(row.league_id, *item) for row in rows for item in row[name]]
        keys = ["league_id", *columns.split()]
        assert actual == sorted(
            tuple(row[key] for key in keys) for row in plain.stored[name]
        )
        assert max(len(row[name]) for row in rows) == 7


def test_league_roster_pages(spark, dataset, plain):
    pages = (
        reporting.league_roster_pages(spark, dataset.warehouse.root.uri)
        .toArrow()
        .to_pylist()
    )
    teams = [team for page in pages for team in page["teams"]]
    assert (
        len(group_by(pages, "league_id")) == len(plain.stored["leagues"]) < len(pages)
    )
    assert max(len(page["teams"]) for page in pages) == 50
    assert all(len(team["slots"]) <= 40 for team in teams)
    slots = [
        slot | {"team_id": team["team_id"]} for team in teams for slot in team["slots"]
    ]
    assert_same_rows(slots, plain.stored["roster_slots"], width=4)
