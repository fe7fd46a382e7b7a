"""End-to-end CLI tests, from raw files in a landing folder to a replica.

All input files, including the malformed ones, are synthetic.
"""

import json

import pytest

from fieldhouse.cli import main
from fieldhouse.model.tables import LOAD_REPORT
from fieldhouse.model.vocabulary import SCENARIOS
from fieldhouse.sources.warehouse import Warehouse
from tests.support.build import make_delivery, write_feed_file

VALUATION = {"primary_position": "C", "total_dollars": 5, "z_scores": {"HR": 1.5}}
LEAGUE = {"league_id": 9, "season_id": 2026}
FILES = {
    "hitters.json": [
        {
            "id_espn": 1,
            "name": "Åsa",
            "stats": {
                "espn": {"current_season": {"AB": 9, "HR": 31, "AVG": float("nan")}},
                "fangraphs": {"ros": {"HR": 2}},
            },
            "valuations": dict.fromkeys(SCENARIOS, VALUATION),
        },
        {"id_espn": 1, "name": "Again", "stats": None},
    ],
    "pitchers.json": [
        {
            "id_espn": 2,
            "name": "Bo",
            "stats": {"espn": {"current_season": {"ERA": float("inf")}}},
        }
    ],
    "league_9_summary.json": LEAGUE
    | {"scoring_categories": {"batting": [{"stat_id": 5, "name": "HR"}]}},
    "team_1_roster.json": LEAGUE | {"team_id": 1, "c": {"player_id": 1}},
    "team_17_roster.json": LEAGUE
    | {"team_id": 17, "bench": [{"player_id": 1}, {"player_id": 2}]},
    "team_2_roster.json": '{"league_id": 9, "team_id": 2, "bench": [',
    "team_3_roster.json": "",
    "league_9_schedule.json": LEAGUE
    | {"matchups": [{"matchup_id": 1, "period_id": 1}]},
    "notes.json": "{}",
    "current/position_summary.csv": "position,role,budget_K/9\nSP,PITCHER,2.5\n",
    "12/ros/position_summary.csv": "role,position\nHITTER,C\n",
}


def write_landing_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        text = (
            content
            if isinstance(content, str)
            else json.dumps(content, ensure_ascii=False, indent=1)
        )
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_landing_files(tmp_path_factory.mktemp("files") / "landing zone", FILES)


@pytest.fixture(scope="module")
def run(spark, folder, tmp_path_factory):
    """Run a full refresh, then return a CLI runner that expands `@name` to a temporary folder."""
    root = tmp_path_factory.mktemp("commands")

    def run_command(line, *extra_args):
        args = [arg.replace("@", f"{root}/") for arg in line.split()]
        return main([*args, *extra_args], spark)

    path_args = "--warehouse @main --export @export --store @store --replica @replica"
    assert (
        run_command(
            f"load-and-sync {path_args} --season 2026 --priced-league 9 --landing",
            folder,
        )
        == 0
    )
    run_command.root = root
    return run_command


def test_landing_folder_is_loaded_and_replicated(spark, run):
    primary, replica = (
        Warehouse(spark, f"{run.root}/{name}").snapshot()
        for name in ("main", "replica")
    )
    assert primary[LOAD_REPORT].filter("stored = 0").select("table_name").collect() == [
        ("matchup_categories",)
    ]
    assignments_df = replica["player_fantasy_assignments"].select(
        "player_id", "team_id"
    )
    assert sorted(assignments_df.collect()) == [(1, 17), (2, 17)]
    prices_df = replica["position_summary"].select(
        "league_id", "valuation_type", "budget_K/9"
    )
    assert sorted(prices_df.collect()) == [(9, "current", 2.5), (12, "ros", None)]
    assert replica["player_stats_pitching"].first().ERA == float("inf")


def test_checks_pass_on_complete_dataset(run, capsys):
    assert run("verify --warehouse @main --replica @replica") == 0
    assert capsys.readouterr().out.count("Åsa") == 2
    assert run("smoke --source @replica") == 0
    assert run("verify-artifacts --warehouse @replica") == 0


@pytest.mark.parametrize(
    "line",
    [
        "verify --warehouse @nowhere",
        "smoke --source @nowhere",
        "verify-artifacts",
        "load --warehouse @nowhere",
        "load --warehouse @nowhere --feeds @nowhere --tables playerz",
        "publish --export @nowhere --store @store --warehouse @main",
        "load-and-sync --feeds @nowhere --warehouse @a --export @b --store @c",
    ],
)
def test_failed_command_returns_nonzero_exit_code(run, line):
    assert run(line) == 1


def test_load_aborts_when_gate_is_missing_tables(run, tmp_path):
    write_feed_file(
        tmp_path, "roster_feed", [make_delivery(1, FILES["team_1_roster.json"])]
    )
    assert (
        run(
            "load --warehouse @gated --tables teams --gate @nowhere --feeds",
            str(tmp_path),
        )
        == 1
    )
    assert not (run.root / "gated").exists()


def test_verify_artifacts_fails_for_unpublished_table(run):
    assert run("verify-artifacts --warehouse @replica --tables teams") == 0
    assert run("verify-artifacts --warehouse @replica --tables teams mascots") == 1


def test_stages_run_independently(run):
    assert run("export --source @main --export @e2 --tables teams") == 0
    assert run("publish --export @e2 --store @s2 --warehouse @m2 --tables teams") == 0
    assert run("replicate --warehouse @m2 --replica @copy2") == 0
    next((run.root / "s2").rglob("part-*")).write_bytes(b"")
    assert run("verify-artifacts --warehouse @copy2") == 1


def test_warehouse_maintenance_commands(spark, run, folder, tmp_path, capsys):
    def count_rows(table):
        return Warehouse(spark, f"{run.root}/kept").snapshot()[table].count()

    assert run("reset --warehouse @kept") == 0
    assert (
        run("merge --warehouse @kept --table teams --mode insert --landing", folder)
        == 0
    )
    assert (count_rows("teams"), count_rows("players")) == (2, 0)
    assert run("reset --warehouse @kept") == 0 and count_rows("teams") == 0
    assert (
        run("unused --warehouse @kept") == 0
        and "/teams/version=" in capsys.readouterr().out
    )

    write_feed_file(
        tmp_path, "roster_feed", [make_delivery(1, FILES["team_1_roster.json"])]
    )
    assert run("follow --stream rosters --warehouse @kept --feeds", str(tmp_path)) == 0
    assert count_rows("live_rosters") == 1


def test_reads_published_table_via_replica(run, capsys):
    assert run("read-published --source @replica --table player_valuation_details") == 0
    assert capsys.readouterr().out.count("1.500") == 5
    assert (
        run(
            "read-published --source @replica --table teams --columns season_id --limit 1"
        )
        == 0
    )
    assert capsys.readouterr().out.count("2026") == 1


def test_reports_and_nested_queries(spark, run, capsys):
    assert run("report --name top_teams --source @main --output @top") == 0
    assert spark.read.parquet(f"{run.root}/top").count() == 2
    assert run("report --name top_teams --source @main --season 2026") == 1
    for season in (2025, 2026):
        assert (
            run(
                f"report --name hitters_over_threshold --source @main --season {season}"
            )
            == 0
        )
        assert ("Åsa" in capsys.readouterr().out) == (season == 2026)
    details = {
        "table": "player_valuation_details",
        "columns": ["stat_category", "z_score"],
    }
    selection = {
        "table": "player_valuations",
        "columns": ["valuation_type"],
        "include": {"z": details},
    }
    assert run("nested --source @main --selection", json.dumps(selection)) == 0
    assert capsys.readouterr().out.count("[{HR, 1.5}]") == 5
