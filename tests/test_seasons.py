"""Test report season, limit and league options on a warehouse with two seasons for one player."""

import pytest

from fieldhouse.model import tables
from fieldhouse.plans.load import reset_tables
from fieldhouse.queries import reporting
from fieldhouse.reports import leaders
from fieldhouse.sources.warehouse import Warehouse
from tests.support.build import table_rows

HOME_RUNS_BY_SEASON = {2025: 50.0, 2026: 35.0}
# Map each report to a function that extracts the season-dependent values from a row.
REPORT_VALUE_GETTERS = {
    reporting.top_hr_hitters: lambda row: [row["HR"]],
    reporting.top_strikeout_pitchers: lambda row: [row["K"]],
    reporting.hitters_over_threshold: lambda row: [row["HR"]],
    reporting.player_current_stats: lambda row: [row["HR"], row["total_dollars"]],
    reporting.position_averages: lambda row: [row["mean_value"]],
    reporting.player_profiles: lambda row: [line["HR"] for line in row["batting"]],
    reporting.players_by_pro_team: lambda row: [
        v["total_dollars"] for v in row["valuations"]
    ],
    reporting.top_hitters_nested: lambda row: [row["max_hr"]],
    reporting.team_rosters: lambda row: [
        line["HR"] for line in row["roster_slots"][0]["player"]["batting"]
    ],
}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    fact_rows = [
        {"player_id": 1, "season_id": season, "stat_period": "espn_current"}
        | dict.fromkeys(["HR", "K", "total_dollars"], value)
        for season, value in HOME_RUNS_BY_SEASON.items()
    ]
    rows_by_table = dict.fromkeys(
        [tables.BATTING, tables.PITCHING, tables.VALUATIONS], fact_rows
    ) | {
        tables.PLAYERS: [{"id_espn": 1, "name": "Kim", "pro_team": "X"}],
        tables.TEAMS: [{"team_id": 1, "league_id": 1}],
        tables.ROSTER_SLOTS: [
            {"team_id": 1, "player_id": player_id} for player_id in (1, 404)
        ],
    }
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("history")))
    with warehouse.transaction() as transaction:
        reset_tables(transaction)
        for table, rows in rows_by_table.items():
            transaction.replace(table.name, table_rows(spark, table, rows))
    return warehouse


@pytest.mark.parametrize(
    "report", REPORT_VALUE_GETTERS, ids=lambda report: report.__name__
)
@pytest.mark.parametrize("season", [None, 2025])
def test_report_uses_requested_season_or_defaults_to_latest(
    spark, history, report, season
):
    rows = report(spark, history.root.uri, season=season).toArrow().to_pylist()
    actual = {value for row in rows for value in REPORT_VALUE_GETTERS[report](row)}
    assert actual == {HOME_RUNS_BY_SEASON[season or 2026]}


def test_leaderboard_on_unfiltered_tables_defaults_to_latest_season(history):
    snapshot = history.snapshot()
    top_df = leaders.top_home_run_hitters(
        snapshot[tables.PLAYERS.name], snapshot[tables.BATTING.name]
    )
    assert [row.HR for row in top_df.collect()] == [HOME_RUNS_BY_SEASON[2026]]


def test_reports_apply_limit_and_league_filter(spark, history):
    warehouse_uri = history.root.uri
    for n in (0, 1):
        assert (
            reporting.hitters_over_threshold(spark, warehouse_uri, limit=n).count() == n
        )
        assert reporting.league_standings(spark, warehouse_uri, league=n).count() == n
