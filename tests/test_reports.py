"""Test flat reports against brute-force implementations over the row-by-row reference model."""

import json
import math
import statistics
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest

from fieldhouse.model.vocabulary import BATTING_SPEC, PITCHING_SPEC
from fieldhouse.queries import reporting
from tests.support.compare import (
    assert_same_rows,
    collect,
    finite_or_none,
    group_by,
    index_by,
    round_decimal,
    total,
)
from tests.support.plain_load import get_nested_value, unpivot_matchups

BATTING = "player_stats_batting"
PITCHING = "player_stats_pitching"
ASSIGNMENTS_TABLE = "player_fantasy_assignments"


def rank_rows(rows, sort_key, limit=None):
    return [
        row | {"place": n}
        for n, row in enumerate(sorted(rows, key=sort_key)[:limit], start=1)
    ]


def get_finite_stats(row, stat_names):
    return {name: finite_or_none(row.get(name)) for name in stat_names.split()}


def leaders(plain, table, stat, limit=None):
    stat_lines = [
        plain.players[player_id] | line
        for player_id, line in plain.current(table).items()
        if player_id in plain.players and finite_or_none(line[stat]) is not None
    ]
    return rank_rows(stat_lines, lambda row: (-row[stat], row["id_espn"]), limit)


def get_current_season_assignments(plain):
    return [row for row in plain.kept(ASSIGNMENTS_TABLE) if row["season_id"] == 2026]


def parse_json_number(value):
    return float(value) if type(value) in (int, float) else None


def test_top_hr_hitters(spark, data_dir, plain):
    expected = [
        row
        | {"AVG": round_decimal(row["AVG"], 3, 4), "RBI": finite_or_none(row["RBI"])}
        for row in leaders(plain, BATTING, "HR", 5)
    ]
    assert_same_rows(reporting.top_hr_hitters(spark, data_dir), expected, width=6)


def test_report_reads_from_warehouse(spark, plain, dataset):
    report_df = reporting.top_hr_hitters(spark, dataset.warehouse.root.uri)
    assert_same_rows(
        report_df.select("place", "id_espn", "HR"),
        leaders(plain, BATTING, "HR", 5),
        width=3,
    )


def test_top_strikeout_pitchers(spark, data_dir, plain):
    expected = [
        row | {rate: round_decimal(row[rate], 2, 4) for rate in ("ERA", "WHIP")}
        for row in leaders(plain, PITCHING, "K", 5)
    ]
    assert_same_rows(
        reporting.top_strikeout_pitchers(spark, data_dir), expected, width=6
    )


def test_hitters_over_threshold(spark, data_dir, plain):
    hitters = [row for row in leaders(plain, BATTING, "HR") if row["HR"] > 30]
    expected = [row | get_finite_stats(row, "AVG RBI") for row in hitters]
    assert_same_rows(
        reporting.hitters_over_threshold(spark, data_dir), expected, width=7
    )


def test_top_teams(spark, data_dir, plain):
    def sort_key(team):
        return (
            team["win_percentage"] is None,
            -(team["win_percentage"] or 0),
            team["team_id"],
        )

    top_teams = rank_rows(
        (team for team in plain.kept("teams") if team["wins"] is not None), sort_key, 5
    )
    expected = [
        team | {"win_percentage": round_decimal(team["win_percentage"])}
        for team in top_teams
    ]
    assert_same_rows(reporting.top_teams(spark, data_dir), expected, width=6)


def test_league_standings(spark, data_dir, plain):
    def sort_key(team):
        return (
            team["win_percentage"] is not None,
            -(team["win_percentage"] or 0),
            team["team_id"],
        )

    leagues = group_by(plain.kept("teams"), "league_id").values()
    expected = [team for teams in leagues for team in rank_rows(teams, sort_key)]
    assert_same_rows(reporting.league_standings(spark, data_dir), expected, width=9)


def test_positional_rankings(spark, data_dir, plain):
    valuations = [
        row | get_finite_stats(row, "total_dollars")
        for row in plain.kept("player_valuations")
    ]
    for position_rows in group_by(
        valuations, "valuation_type", "primary_position"
    ).values():
        values = [
            row["total_dollars"]
            for row in position_rows
            if row["total_dollars"] is not None
        ]
        for row in position_rows:
            player_value = (
                -math.inf if row["total_dollars"] is None else row["total_dollars"]
            )
            row["position_rank"] = 1 + sum(value > player_value for value in values)
            row["name"] = get_nested_value(plain.players, row["player_id"], "name")
    assert_same_rows(reporting.positional_rankings(spark, data_dir), valuations)


def test_player_ages(spark, data_dir, plain):
    def compute_age(birth_date):
        if birth_date and birth_date <= date(2026, 6, 30):
            return 2026 - birth_date.year - (birth_date.month > 6)
        return None

    expected = [
        row | {"age": compute_age(row["date_of_birth"])}
        for row in plain.players.values()
    ]
    assert_same_rows(reporting.player_ages(spark, data_dir), expected)


def test_player_current_stats(spark, data_dir, plain):
    stat_lines = plain.current(BATTING)
    valuations = group_by(plain.kept("player_valuations"), "player_id")
    expected = [
        player
        | get_finite_stats(stat_lines.get(player_id, {}), "AVG HR RBI SB")
        | get_finite_stats(valuation, "total_dollars")
        | {"valuation_position": valuation.get("primary_position")}
        | {name: valuation.get(name) for name in ("valuation_type", "tier")}
        for player_id, player in plain.players.items()
        for valuation in valuations[player_id] or [{}]
    ]
    assert_same_rows(reporting.player_current_stats(spark, data_dir), expected)


def test_position_averages(spark, data_dir, plain):
    stat_values = [
        {"primary_position": plain.players[line["player_id"]]["primary_position"]}
        | {
            "stat_period": line["stat_period"],
            "stat": stat,
            "value": round_decimal(line[stat]),
        }
        for table, stats in (
            (BATTING, "HR RBI SB AVG OBP SLG"),
            (PITCHING, "K ERA WHIP"),
        )
        for line in plain.kept(table)
        for stat in stats.split()
        if line["player_id"] in plain.players and finite_or_none(line[stat]) is not None
    ]
    expected = [
        rows[0]
        | {
            "players": len(rows),
            "mean_value": float(statistics.mean(row["value"] for row in rows)),
        }
        for rows in group_by(
            stat_values, "primary_position", "stat_period", "stat"
        ).values()
    ]
    assert_same_rows(reporting.position_averages(spark, data_dir), expected)


def test_projection_accuracy(spark, data_dir, plain):
    stat_sources = {
        "hitter": (plain.current(BATTING), "HR R RBI SB AVG"),
        "pitcher": (plain.current(PITCHING), "IP K ERA WHIP"),
    }
    comparisons = []
    for row in plain.kept("player_projections"):
        stat_lines, stats = stat_sources[row["player_type"]]
        for stat in (
            stats.split()
            if row["projection_period"] in ("preseason", "updated")
            else ()
        ):
            projected = parse_json_number(
                get_nested_value(json.loads(row["projections"]), stat)
            )
            actual = finite_or_none(
                get_nested_value(stat_lines, row["player_id"], stat)
            )
            if None not in (projected, actual):
                comparisons.append(row | {"stat": stat, "pair": (projected, actual)})
    expected = []
    for rows in group_by(
        comparisons, "projection_period", "player_type", "stat"
    ).values():
        projected, actual = zip(*(row["pair"] for row in rows), strict=True)
        errors = [abs(row["pair"][0] - row["pair"][1]) for row in rows]
        metrics = {
            "players": len(rows),
            "mean_projected": statistics.fmean(projected),
            "mean_actual": statistics.fmean(actual),
            "mean_abs_error": statistics.fmean(errors),
            "rmse": math.sqrt(statistics.fmean(error**2 for error in errors)),
        }
        expected.append(rows[0] | metrics)
    assert_same_rows(reporting.projection_accuracy(spark, data_dir), expected)


def test_json_field_access(spark, data_dir, plain):
    expected = []
    for row in plain.kept("player_projections"):
        projections = json.loads(row["projections"])
        player = plain.players.get(row["player_id"])
        json_kind = {dict: "object", list: "array"}.get(type(projections), "other")
        pitch = (
            get_nested_value(projections[0], "pitch") if json_kind == "array" else None
        )
        slots = get_nested_value(player, "eligible_slots")
        fields = {
            "json_kind": json_kind,
            "entries": None if json_kind == "other" else len(projections),
            "projected_hr": parse_json_number(get_nested_value(projections, "HR")),
            "heart_runs": parse_json_number(
                get_nested_value(projections, "heart", "runs")
            ),
            "first_pitch": pitch if isinstance(pitch, str) else None,
            "first_slot": slots[0] if slots else None,
            "slot_count": None if slots is None else len(slots),
            "birth_country": get_nested_value(player, "birth_place", "country"),
        }
        expected.append(row | fields)
    assert_same_rows(reporting.json_field_access(spark, data_dir), expected)


def test_team_totals(spark, data_dir, plain):
    stat_sources = {
        "batters": (plain.current(BATTING), "AB H R HR RBI SB"),
        "pitchers": (plain.current(PITCHING), "OUTS ER K QS SVHD"),
    }
    expected = []
    for (team_id, season), slots in group_by(
        plain.kept("roster_slots"), "team_id", "season_id"
    ).items():
        row = {"team_id": team_id, "season_id": season, "players": len(slots)}
        for player_type, (lines_by_player, stats) in stat_sources.items():
            player_ids = [slot["player_id"] for slot in slots if season == 2026]
            stat_lines = [
                lines_by_player[player_id]
                for player_id in player_ids
                if player_id in lines_by_player
            ]
            row |= {
                stat: total(finite_or_none(line[stat]) for line in stat_lines)
                for stat in stats.split()
            }
            row[player_type] = len(stat_lines)
        expected.append(row)
    assert_same_rows(reporting.team_totals(spark, data_dir), expected)


@pytest.fixture(scope="module")
def category_values(plain):
    """Pair each assignment with the player's non-null values in the league's scoring categories."""
    stat_sources = {
        "batting": (plain.current(BATTING), BATTING_SPEC.stats),
        "pitching": (plain.current(PITCHING), PITCHING_SPEC.stats),
    }
    categories = group_by(plain.kept("league_scoring_categories"), "league_id")
    assignment_values = []
    for assignment in plain.kept(ASSIGNMENTS_TABLE):
        values = []
        for category in (
            categories[assignment["league_id"]]
            if assignment["season_id"] == 2026
            else ()
        ):
            stat_lines, stats = stat_sources.get(category["stat_type"], ({}, ()))
            stat = category["stat_name"].replace("K/9", "k_per_9")
            value = (
                round_decimal(
                    get_nested_value(stat_lines, assignment["player_id"], stat)
                )
                if stat in stats
                else None
            )
            values += [] if value is None else [category | {"stat_value": value}]
        assignment_values.append((assignment, values))
    return assignment_values


@pytest.mark.parametrize("weights", [{}, {"HR": 2.5, "K/9": 0}])
def test_fantasy_points(spark, data_dir, category_values, weights):
    def compute_points(row):
        sign = -1 if row["is_reverse"] else 1
        return sign * Decimal(weights.get(row["stat_name"], 1)) * row["stat_value"]

    expected = [
        assignment
        | {
            "points": round_decimal(sum(map(compute_points, values))),
            "categories_scored": len(values),
        }
        for assignment, values in category_values
    ]
    assert_same_rows(reporting.fantasy_points(spark, data_dir, weights), expected)


def test_stat_leaders(spark, data_dir, category_values):
    def sort_key(row):
        return row["stat_value"] * (1 if row["is_reverse"] else -1), row["player_id"]

    entries = [
        value | assignment for assignment, values in category_values for value in values
    ]
    category_groups = group_by(entries, "league_id", "stat_type", "stat_id").values()
    expected = [row for rows in category_groups for row in rank_rows(rows, sort_key, 5)]
    assert_same_rows(reporting.stat_leaders(spark, data_dir), expected)


def test_player_ownership(spark, data_dir, plain):
    assignments = get_current_season_assignments(plain)
    league_count = len(group_by(assignments, "league_id"))
    assignments_by_player = group_by(assignments, "player_id")
    expected = []
    for player_id, player in plain.players.items():
        draft_values = [
            row["draft_value"]
            for row in assignments_by_player[player_id]
            if row["draft_value"] is not None
        ]
        aggregates = {"mean": statistics.fmean, "median": statistics.median, "max": max}
        expected.append(
            {"player_id": player_id, "name": player["name"]}
            | {"leagues_owned": len(assignments_by_player[player_id])}
            | {"owned_share": len(assignments_by_player[player_id]) / league_count}
            | {
                f"{name}_draft_value": agg(draft_values) if draft_values else None
                for name, agg in aggregates.items()
            }
        )
    assert_same_rows(reporting.player_ownership(spark, data_dir), expected)


def test_best_free_agents(spark, data_dir, plain):
    owned_keys = {
        (row["league_id"], row["player_id"])
        for row in get_current_season_assignments(plain)
    }
    candidates = [
        row | {"name": plain.players[row["player_id"]]["name"]}
        for row in plain.kept("player_valuations")
        if row["valuation_type"] == "current"
        and finite_or_none(row["total_dollars"]) is not None
        and row["player_id"] in plain.players
    ]
    expected = [
        row | {"league_id": league_id}
        for position_rows in group_by(candidates, "primary_position").values()
        for league_id in group_by(plain.kept("leagues"), "league_id")
        for row in rank_rows(
            (
                row
                for row in position_rows
                if (league_id, row["player_id"]) not in owned_keys
            ),
            lambda row: (-row["total_dollars"], row["player_id"]),
            3,
        )
    ]
    assert_same_rows(reporting.best_free_agents(spark, data_dir), expected)


def test_roster_value_at_league_prices(spark, data_dir, plain):
    prices = index_by(
        plain.kept("position_summary"), "league_id", "valuation_type", "position"
    )
    details = group_by(
        plain.kept("player_valuation_details"), "player_id", "valuation_type"
    )
    priced_details = []
    for assignment in get_current_season_assignments(plain):
        for detail in details[assignment["player_id"], "current"]:
            price_key = (assignment["league_id"], "current", detail["primary_position"])
            price = round_decimal(
                get_nested_value(
                    prices, price_key, f"dollars_per_z_{detail['stat_category']}"
                )
            )
            if (
                price is not None
                and (z := round_decimal(detail["z_score"])) is not None
            ):
                priced_details.append(
                    detail | assignment | {"z": z, "dollars": z * price}
                )
    expected = [
        rows[0]
        | {
            "players": len(group_by(rows, "player_id")),
            "total_z": sum(row["z"] for row in rows),
        }
        | {"dollars": sum(row["dollars"] for row in rows)}
        for rows in group_by(
            priced_details, "league_id", "team_id", "stat_category"
        ).values()
    ]
    assert_same_rows(reporting.roster_value_at_league_prices(spark, data_dir), expected)


def test_standings_by_period(spark, data_dir, plain):
    regular_season_results = [
        side
        for matchup in plain.kept("matchups")
        if not (matchup["is_playoff"] or matchup["is_bye_week"])
        and sum(any(side["record"] or ()) for side in unpivot_matchups([matchup])) == 2
        for side in unpivot_matchups([matchup])
    ]
    records = []
    for team_results in group_by(
        regular_season_results, "league_id", "season_id", "team_id"
    ).values():
        for period in group_by(team_results, "period_id"):
            scores = [
                result["record"]
                for result in team_results
                if result["period_id"] <= period
            ]
            wins, losses, ties = map(sum, zip(*scores, strict=True))
            win_pct = round_decimal(
                Decimal(2 * wins + ties) / (2 * (wins + losses + ties)), 4
            )
            record = {
                "wins": wins,
                "losses": losses,
                "ties": ties,
                "win_percentage": win_pct,
            }
            records.append(team_results[0] | record | {"period_id": period})
    for standings in group_by(records, "league_id", "season_id", "period_id").values():
        for row in standings:
            row["place"] = 1 + sum(
                other["win_percentage"] > row["win_percentage"] for other in standings
            )
    assert_same_rows(reporting.standings_by_period(spark, data_dir), records)


def test_roster_moves(spark, data_dir, plain):
    expected = []
    for history in plain.roster_histories():
        for before, after in pairwise(history):
            for player_id in before["slots"] | after["slots"]:
                old_slot, new_slot = (
                    get_nested_value(snapshot, "slots", player_id, "lineup_slot")
                    for snapshot in (before, after)
                )
                move_type = (
                    "add"
                    if old_slot is None
                    else "drop" if new_slot is None else "move"
                )
                move = {
                    "player_id": player_id,
                    "move_type": move_type,
                    "from_slot": old_slot,
                    "to_slot": new_slot,
                }
                expected += [after | move] if old_slot != new_slot else []
    assert_same_rows(reporting.roster_moves(spark, data_dir), expected)


def test_approx_category_percentiles_have_rank_error_within_one_percent(
    spark, data_dir, plain
):
    results = [
        row
        for row in plain.kept("matchup_categories")
        if finite_or_none(row["value"]) is not None
        and row["result"] in ("WIN", "LOSS", "TIE")
    ]
    groups = group_by(results, "category", "result")
    report = collect(reporting.approx_category_percentiles(spark, data_dir))
    assert index_by(report, "category", "result").keys() == groups.keys()
    for row in report:
        values = [result["value"] for result in groups[row["category"], row["result"]]]
        assert row["value_count"] == len(values)
        assert row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (percentile + 1) / 100 * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (percentile - 1) / 100 * len(values) - 1
            )


def test_approx_player_reach_is_within_tolerance_of_exact_counts(
    spark, data_dir, plain
):
    teams = index_by(plain.kept("teams"), "team_id")
    slots_by_player = group_by(plain.kept("roster_slots"), "player_id")
    report = index_by(
        collect(reporting.approx_player_reach(spark, data_dir)), "player_id"
    )
    assert {player_id: row["slots"] for player_id, row in report.items()} == {
        player_id: len(rows) for player_id, rows in slots_by_player.items()
    }
    key_getters = {
        "approx_leagues": lambda slot: slot["league_id"],
        "approx_owners": lambda slot: get_nested_value(
            teams, slot["team_id"], "primary_owner"
        ),
    }
    for column, get_key in key_getters.items():
        exact_counts = {
            player_id: len(set(map(get_key, rows)) - {None})
            for player_id, rows in slots_by_player.items()
        }
        errors = [
            (abs(report[player_id][column] - exact), exact)
            for player_id, exact in exact_counts.items()
        ]
        assert all(
            error <= (max(0.15 * exact, 3) if exact else 0) for error, exact in errors
        )
        assert sum(
            error <= max(0.05 * exact, 1) for error, exact in errors
        ) >= 0.95 * len(errors)
