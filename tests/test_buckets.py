"""Test that small writes and lookups on large bucketed tables are correct and touch few files."""

import shutil
from datetime import datetime

import pytest

from fieldhouse.cli import main
from fieldhouse.model.tables import (
    BATTING,
    DATA_TABLES,
    PLAYERS,
    QUARANTINE,
    ROSTER_SLOTS,
    TEAMS,
)
from fieldhouse.operators import merge
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.operators.joins import bloom_prefilter
from fieldhouse.plans import changes, incremental
from fieldhouse.plans.changes import (
    GRAIN_SETTING,
    apply_changes,
    compact_tables,
    overwrite_table,
)
from fieldhouse.plans.delete import DELETE_STAGES, delete_rows
from fieldhouse.plans.load import LoadOptions, load_tables, reset_tables
from fieldhouse.queries import loading
from fieldhouse.reports.lookups import ID_COLUMN_BY_KIND, lookup_roster_slots
from fieldhouse.sources.layout import MAX_BUCKETS, Layout
from fieldhouse.sources.warehouse import Warehouse
from tests.support import measure
from tests.support.build import make_feeds, generate_table_df
from tests.support.compare import (
    assert_same_rows,
    finite_or_none,
    group_by,
    index_by,
    local_path,
)

OPTIONS = LoadOptions(2026, datetime(2026, 10, 1))
PLAYER_COUNT, TEAM_COUNT, STAR = 40_000, 15_000, 0


def get_team_players(team_id):
    """Return the team's player IDs. `STAR` is a hot key that appears on every third team."""
    player_ids = {
        1 + (team_id * 7919 + slot * 104_729) % (PLAYER_COUNT - 1) for slot in range(20)
    }
    return player_ids | ({STAR} if team_id % 3 == 0 else set())


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Write two seasons of batting stats, then load about 300,000 roster slots via the loader."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("large")))
    key_exprs = {
        "player_id": "n div 2",
        "season_id": "2025 + n % 2",
        "stat_period": "'espn_current'",
    }
    with warehouse.transaction() as transaction:
        reset_tables(transaction)
        players_df = generate_table_df(
            spark, PLAYERS, PLAYER_COUNT, id_espn="n", name="n"
        )
        overwrite_table(transaction, PLAYERS, players_df)
        batting_df = generate_table_df(
            spark, BATTING, 2 * PLAYER_COUNT, **key_exprs, HR="n"
        )
        overwrite_table(transaction, BATTING, batting_df)
    rosters = [
        {"team_id": team, "league_id": 1, "season_id": 2026, "team_name": f"T{team}"}
        | {"bench": [{"player_id": player} for player in get_team_players(team)]}
        for team in range(TEAM_COUNT)
    ]
    feeds = make_feeds(
        spark, roster_feed=[*rosters, {"team_id": -1, "c": {"player_id": 1}}]
    )
    return load_tables(feeds, warehouse, [TEAMS, ROSTER_SLOTS], OPTIONS)


@pytest.fixture
def copy(spark, large, tmp_path):
    shutil.copytree(local_path(large.warehouse.root.uri), tmp_path / "copy")
    return Warehouse(spark, str(tmp_path / "copy"))


def list_files_by_table(warehouse):
    return {
        table: measure.list_table_files(warehouse.snapshot(), table.name)
        for table in DATA_TABLES
    }


def test_bucket_count_scales_with_sqrt_of_row_count():
    bucket_counts = [
        Layout.fitted(None, ["a"], row_count).buckets["a"]
        for row_count in (0, 4096, 2**20, 10**15)
    ]
    assert bucket_counts == [1, 2, 32, MAX_BUCKETS]
    assert Layout.fitted("season_id", ["a", "b"], 2**20) == Layout(
        "season_id", {"a": 4, "b": 8}
    )


def test_single_row_upsert_rewrites_one_bucket_in_one_partition(spark, copy):
    files_before = list_files_by_table(copy)[BATTING]
    doc = {
        "id_espn": 7,
        "name": "7",
        "stats": {"espn": {"current_season": {"AB": 1, "HR": -1}}},
    }
    incremental.upsert_rows(
        make_feeds(spark, player_feed=[doc]), copy, BATTING, OPTIONS
    )
    files_after = list_files_by_table(copy)[BATTING]
    batting_df = copy.snapshot()[BATTING.name]
    [(replaced_path, _)] = files_before - files_after
    assert measure.compute_rewritten_fraction(files_before, files_after) < 0.07
    assert list(map(local_path, copy.unused_folders())) == [replaced_path.parent]
    assert batting_df.count() == 2 * PLAYER_COUNT
    assert batting_df.filter("HR <> id - 1").select("id", "season_id").collect() == [
        (16, 2026)
    ]


def test_delete_preserves_layouts_and_unaffected_buckets(spark, large, copy):
    files_before = list_files_by_table(copy)
    schema = ", ".join(f"{name} bigint" for name in DELETE_STAGES)
    report_df = delete_rows(
        copy, create_literal_df(spark, [(7, None, None, None)], schema)
    )
    slot_count = sum(7 in get_team_players(team) for team in range(TEAM_COUNT))
    deleted_counts = dict(
        report_df.filter("deleted > 0").select("table_name", "deleted").collect()
    )
    assert deleted_counts == {
        PLAYERS.name: 1,
        BATTING.name: 2,
        ROSTER_SLOTS.name: slot_count,
    }
    files_after = list_files_by_table(copy)
    replaced = {
        table: len(files_before[table] - files_after[table]) for table in DATA_TABLES
    }
    assert 1 <= replaced.pop(ROSTER_SLOTS) <= 4 < len(files_after[ROSTER_SLOTS])
    assert {table: count for table, count in replaced.items() if count} == {
        PLAYERS: 1,
        BATTING: 2,
    }
    assert all(copy.snapshot().layout(name) == large.layout(name) for name in large)


def test_rejected_rows_are_quarantined_and_excluded_from_buckets(large):
    assert large[ROSTER_SLOTS.name].count() == sum(
        len(get_team_players(n)) for n in range(TEAM_COUNT)
    )
    rejected = large[QUARANTINE].select("table_name", "reason").collect()
    assert sorted(rejected) == [(ROSTER_SLOTS.name, "bad"), (TEAMS.name, "bad")]


@pytest.mark.parametrize("column", ID_COLUMN_BY_KIND.values())
def test_point_lookup_scans_small_fraction_of_roster_slots(spark, large, column):
    scan_fractions = []
    for lookup_id in (1, 77, 4000, 14_999):
        result_df = large.near(
            ROSTER_SLOTS.name,
            create_literal_df(spark, [(lookup_id,)], f"{column} bigint"),
        )
        assert {row[column] for row in result_df.collect()} == {lookup_id}
        scan_fractions.append(measure.count_rows_read(result_df) / (20 * TEAM_COUNT))
    assert sum(scan_fractions) / len(scan_fractions) < 0.1


def test_lookup_returns_all_rows_for_hot_key_and_none_for_unknown_id(
    spark, large, capsys
):
    owners = (
        lookup_roster_slots(large, "player", STAR).select("team_name", "HR").collect()
    )
    assert sorted(owners) == sorted((f"T{team}", 1) for team in range(0, TEAM_COUNT, 3))
    roster = (
        lookup_roster_slots(large, "team", 5, season=2025)
        .select("name", "HR")
        .collect()
    )
    assert sorted(roster) == sorted(
        (str(player), 2 * player) for player in get_team_players(5)
    )
    assert lookup_roster_slots(large, "team", -(2**63)).collect() == []
    command = ["lookup", "--warehouse", large.warehouse.root.uri]
    assert main([*command, "--team", "0"], spark) == 0 and main(command, spark) == 1
    assert capsys.readouterr().out.count("T0") == len(get_team_players(0))


def test_lookup_player_or_team(spark, data_dir, plain):
    teams = index_by(plain.kept(TEAMS.name), "team_id")
    players = index_by(plain.kept(PLAYERS.name), "id_espn")
    batting_stats = index_by(plain.kept(BATTING.name), "player_id", "stat_period")
    expected = []
    for kind, column in ID_COLUMN_BY_KIND.items():
        slots = group_by(plain.kept(ROSTER_SLOTS.name), column)
        most_frequent_id = min(
            slots, key=lambda lookup_id: (-len(slots[lookup_id]), lookup_id)
        )
        requests = {
            "lowest": min(slots),
            "highest": max(slots),
            "busiest": most_frequent_id,
        }
        for request, slot in (
            (name, slot) for name in requests for slot in slots[requests[name]]
        ):
            player = players.get(slot["player_id"], {})
            stats = batting_stats.get((player.get("id_espn"), "espn_current"), {})
            expected.append(
                {"kind": kind, "request": request, **slot}
                | {"team_name": teams.get(slot["team_id"], {}).get("team_name")}
                | {name: player.get(name) for name in ("name", "primary_position")}
                | {
                    name: finite_or_none(stats.get(name))
                    for name in ("AVG", "HR", "RBI")
                }
            )
    assert_same_rows(loading.lookup_player_or_team(spark, data_dir), expected, width=12)


def test_insert_shuffle_scales_with_batch_size_not_table_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def measure_insert_shuffle(table_size, batch_size):
        existing_df = session.range(0, 2 * table_size, 2).toDF("team_id")
        batch_df = session.range(batch_size).selectExpr(
            "id AS team_id", "id AS arrival"
        )
        inserts_df = merge.filter_insertable_rows(
            existing_df, batch_df, TEAMS, ["arrival"]
        )
        assert sorted(row.team_id for row in inserts_df.collect()) == list(
            range(1, batch_size, 2)
        )
        return measure.count_rows_shuffled(inserts_df)

    assert (
        measure_insert_shuffle(10_000, 100)
        == measure_insert_shuffle(2_000_000, 100)
        <= 3 * 100
    )
    assert measure_insert_shuffle(2_000_000, 10_000) <= 3 * 10_000


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(5000).selectExpr("id AS a", "nullif(string(id % 7), '0') AS b")
    batch_df = df.filter("a % 50 = 1").selectExpr("int(a) AS a", "b")
    matches = set(df.join(batch_df, ["a", "b"], "left_semi").collect())
    assert (
        matches
        < set(bloom_prefilter(df, batch_df, ["a", "b"], words=4).collect())
        < set(df.collect())
    )
    assert bloom_prefilter(df, batch_df.limit(0), ["a", "b"]).isEmpty()


def test_compaction_merges_inserts_and_adds_buckets_as_table_grows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(GRAIN_SETTING, "1")
    warehouse = Warehouse(session, str(tmp_path))
    teams_df = generate_table_df(session, TEAMS, 100, team_id="n")

    def insert_and_compact(start, stop):
        with warehouse.transaction() as transaction:
            inserts_df = teams_df.filter(f"team_id >= {start} AND team_id < {stop}")
            apply_changes(transaction, TEAMS.name, None, inserts_df)
        compact_tables(warehouse, [TEAMS])
        snapshot = warehouse.snapshot()
        assert sorted(row.team_id for row in snapshot[TEAMS.name].collect()) == list(
            range(stop)
        )
        return set(snapshot.parts(TEAMS.name))

    with warehouse.transaction() as transaction:
        reset_tables(transaction)
    first = insert_and_compact(0, 60)
    second = insert_and_compact(60, 61)
    third = insert_and_compact(61, 100)
    assert (len(first), len(second), len(first & second), len(third)) == (4, 4, 3, 8)


def test_merges_compact_appended_files_and_rebucket_as_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "MAX_PILE", 2)
    session = spark.newSession()
    session.conf.set(GRAIN_SETTING, "10")
    warehouse = Warehouse(session, str(tmp_path))
    with warehouse.transaction() as transaction:
        overwrite_table(
            transaction, TEAMS, generate_table_df(session, TEAMS, 30, team_id="n")
        )

    def insert_teams_up_to(stop):
        rosters = [
            {"team_id": n, "league_id": 1, "season_id": 2026} for n in range(stop)
        ]
        feeds = make_feeds(session, roster_feed=rosters)
        incremental.insert_new_rows(feeds, warehouse, TEAMS, OPTIONS)
        snapshot = warehouse.snapshot()
        assert sorted(row.team_id for row in snapshot[TEAMS.name].collect()) == list(
            range(stop)
        )
        return snapshot.layout(TEAMS.name).buckets["team_id"], measure.list_table_files(
            snapshot, TEAMS.name
        )

    initial_files = measure.list_table_files(warehouse.snapshot(), TEAMS.name)
    (_, uncompacted_files), (bucket_count, compacted_files) = insert_teams_up_to(
        35
    ), insert_teams_up_to(100)
    assert (
        bucket_count == 1
        and initial_files < uncompacted_files
        and uncompacted_files & compacted_files == initial_files
    )
    assert len(compacted_files - initial_files) == 1
    bucket_count, rebucketed_files = insert_teams_up_to(160)
    assert bucket_count == len(rebucketed_files) == 4
