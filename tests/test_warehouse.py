"""Test commits and warehouse state after interrupted, failed or repeated loads and merges."""

from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from fieldhouse.audits.schema_gate import schema_gate
from fieldhouse.errors import (
    CommitConflictError,
    ConfigurationError,
    MissingTableError,
    RejectedInputError,
    SchemaMismatchError,
    VerificationError,
)
from fieldhouse.model import tables
from fieldhouse.model.tables import (
    BATTING,
    MATCHUP_CATEGORIES,
    MATCHUPS,
    PLAYERS,
    QUARANTINE,
    TEAMS,
)
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.plans import incremental, load
from fieldhouse.plans.catch_up import merge_deliveries
from fieldhouse.plans.changes import apply_changes
from fieldhouse.plans.derive import Derivation
from fieldhouse.plans.load import LoadOptions, load_dataset, load_tables
from fieldhouse.session import get_shared_dir
from fieldhouse.sources.warehouse import Transaction
from tests.support.build import make_feeds, table_rows
from tests.support.compare import collect, local_path

OPTIONS = LoadOptions(2026, datetime(2026, 9, 1))
LATER_OPTIONS = LoadOptions(2026, datetime(2026, 10, 1))


def make_batter(player_id, home_runs, **overrides):
    stats = {"espn": {"current_season": {"AB": 10, "HR": home_runs}}}
    return {
        "id_espn": player_id,
        "name": f"Player {player_id}",
        "stats": stats,
        **overrides,
    }


def ids(snapshot, name="numbers"):
    return sorted(row.id for row in snapshot[name].collect())


def get_file_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns
        for path in local_path(warehouse.root.uri).rglob("*.parquet")
    }


def test_snapshot_is_isolated_from_table_replacement(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("numbers", spark.range(2))
        assert not warehouse.snapshot()
    first_snapshot = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        transaction.replace("numbers", spark.range(5, 6))
        transaction.append("numbers", spark.range(9, 10))
    assert (ids(first_snapshot), ids(warehouse.snapshot())) == ([0, 1], [5, 9])
    assert warehouse.unused_folders() == first_snapshot.folders("numbers")
    with pytest.raises(MissingTableError, match="no table letters"):
        first_snapshot["letters"]


def test_failed_transaction_deletes_only_its_own_files(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("numbers", spark.range(2))
    mtimes_before = get_file_mtimes(warehouse)
    with pytest.raises(PySparkException), warehouse.transaction() as transaction:
        transaction.replace("numbers", spark.range(7))
        transaction.replace(
            "broken", spark.range(1).selectExpr("int(raise_error('stop')) AS id")
        )
    assert get_file_mtimes(warehouse) == mtimes_before and ids(
        warehouse.snapshot()
    ) == [0, 1]


def test_uncommitted_files_are_never_read(spark, warehouse):
    uncommitted_transaction = Transaction(warehouse.snapshot())
    uncommitted_transaction.replace("numbers", spark.range(100))
    with warehouse.transaction() as transaction:
        transaction.append("numbers", spark.range(1))
    assert ids(warehouse.snapshot()) == [0]
    assert warehouse.unused_folders() == uncommitted_transaction.folders("numbers")


def test_stale_transaction_raises_commit_conflict(spark, warehouse):
    with pytest.raises(
        CommitConflictError
    ), warehouse.transaction() as stale_transaction:
        stale_transaction.replace("numbers", spark.range(3))
        with warehouse.transaction() as concurrent_transaction:
            concurrent_transaction.replace("numbers", spark.range(1))
    assert ids(warehouse.snapshot()) == [0]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_empty_feeds_produce_empty_tables_with_expected_schemas(spark, warehouse):
    snapshot = load_dataset(make_feeds(spark), warehouse, OPTIONS)
    report = collect(snapshot[tables.LOAD_REPORT].drop("table_name"))
    assert len(report) == 14 and not any(
        count for row in report for count in row.values()
    )
    for table in tables.DATA_TABLES:
        assert snapshot[table.name].dtypes == [
            (field.name, field.type) for field in table.stored_fields
        ]


def test_matchups_and_categories_are_committed_atomically(
    spark, warehouse, monkeypatch
):
    def load_matchups(*matchup_ids):
        matchups = [
            {"matchup_id": matchup_id, "period_id": 1, "is_bye_week": True}
            for matchup_id in matchup_ids
        ]
        feeds = make_feeds(
            spark,
            schedule_feed=[{"league_id": 1, "season_id": 2026, "matchups": matchups}],
        )
        load_tables(feeds, warehouse, [MATCHUPS, MATCHUP_CATEGORIES], OPTIONS)

    def get_row_counts():
        return [
            warehouse.snapshot()[table.name].count()
            for table in (MATCHUPS, MATCHUP_CATEGORIES)
        ]

    def fail_on_categories(
        transaction, name, *args, original_write=Transaction.write_split
    ):
        if name == MATCHUP_CATEGORIES.name:
            raise OSError("disk full")
        return original_write(transaction, name, *args)

    load_matchups(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "write_split", fail_on_categories)
        load_matchups(1, 2)
    assert get_row_counts() == [1, 1]
    load_matchups(1, 2)
    assert get_row_counts() == [2, 2]


def test_strict_load_writes_only_quarantine_on_invalid_input(spark, warehouse):
    feeds = make_feeds(spark, player_feed=[make_batter(1, 3), {"id_espn": 2}, "{"])
    with pytest.raises(RejectedInputError, match="2 documents and rows"):
        load_tables(feeds, warehouse, [PLAYERS], replace(OPTIONS, strict=True))
    with pytest.raises(RejectedInputError):
        incremental.upsert_rows(
            feeds, warehouse, PLAYERS, replace(OPTIONS, strict=True)
        )
    assert list(warehouse.snapshot()) == [QUARANTINE]


def test_schema_validation_reports_all_mismatches_before_writing(spark, warehouse):
    feeds = make_feeds(spark, player_feed=[make_batter(1, 3)])
    feeds["player_feed"] = feeds["player_feed"].replace("file.json", "hitters.json")
    target_columns = {
        PLAYERS.name: [*PLAYERS.columns[:-1], "Jersey", "created_at"],
        tables.PITCHING.name: ["player_id"],
        TEAMS.name: TEAMS.columns[:-1],
    }
    with pytest.raises(
        SchemaMismatchError, match="^players lacks jersey; teams lacks waiver_rank$"
    ):
        load_dataset(feeds, warehouse, replace(OPTIONS, targets=target_columns))
    assert not warehouse.root.exists()

    players_row, pitching_row = schema_gate(
        feeds["player_feed"], target_columns
    ).collect()
    assert tuple(players_row) == ("players", 1, ["jersey"], ["Jersey"], False)
    assert (
        pitching_row.passed
        and pitching_row.missing_columns
        and pitching_row.trigger_docs == 0
    )


def test_insert_preserves_existing_rows_and_quarantines_conflicts(spark, warehouse):
    load_tables(
        make_feeds(spark, player_feed=[make_batter(1, 0, id_xmlbam=7)]),
        warehouse,
        [PLAYERS],
        OPTIONS,
    )
    mtimes_before = get_file_mtimes(warehouse)
    documents = [
        make_batter(1, 0, name="Renamed"),
        make_batter(2, 0, id_xmlbam=7),
        make_batter(2, 0, id_xmlbam=8),
    ]
    for _ in range(2):
        incremental.insert_new_rows(
            make_feeds(spark, player_feed=documents), warehouse, PLAYERS, LATER_OPTIONS
        )
        snapshot = warehouse.snapshot()
        assert sorted(
            snapshot[PLAYERS.name].select("name", "id_xmlbam", "created_at").collect()
        ) == [
            ("Player 1", 7, OPTIONS.run_time),
            ("Player 2", 8, LATER_OPTIONS.run_time),
        ]
        assert snapshot[QUARANTINE].select("delivery_id", "reason").collect() == [
            (1, "conflict")
        ]
    assert mtimes_before.items() <= get_file_mtimes(warehouse).items()


def test_upsert_appends_secondary_key_conflicts_to_existing_quarantine(
    spark, warehouse
):
    initial_feeds = make_feeds(spark, player_feed=[make_batter(1, 0, id_xmlbam=7)])
    load_tables(initial_feeds, warehouse, [PLAYERS], OPTIONS)
    for documents in (
        ["{first"],
        ["{second", make_batter(2, 0, id_xmlbam=7), make_batter(3, 0)],
    ):
        incremental.upsert_rows(
            make_feeds(spark, player_feed=documents), warehouse, PLAYERS, LATER_OPTIONS
        )
    snapshot = warehouse.snapshot()
    assert dict(snapshot[PLAYERS.name].select("id_espn", "id_xmlbam").collect()) == {
        1: 7,
        3: None,
    }
    reasons = sorted(row.reason for row in snapshot[QUARANTINE].collect())
    assert reasons == ["conflict", "unreadable", "unreadable"]


def test_reloading_only_valuations_keeps_details_linked_to_correct_player(
    spark, warehouse
):
    def make_valuation_feeds(*player_ids):
        valuations = {"current": {"primary_position": "C", "z_scores": {"HR": 1}}}
        return make_feeds(
            spark,
            player_feed=[make_batter(n, 0, valuations=valuations) for n in player_ids],
        )

    parent = tables.VALUATIONS
    child = tables.VALUATION_DETAILS
    load_tables(make_valuation_feeds(1), warehouse, [parent, child], OPTIONS)
    snapshot = load_tables(make_valuation_feeds(2, 1), warehouse, [parent], OPTIONS)
    player_by_valuation = dict(
        snapshot[parent.name].select("id", "player_id").collect()
    )
    assert (
        dict(snapshot[child.name].select("valuation_id", "player_id").collect())
        == player_by_valuation
    )


def test_delivery_reserves_at_least_one_surrogate_id_per_byte(spark):
    large_document = {"padding": "x" * 2**24}
    derivation = Derivation(
        make_feeds(spark, player_feed=[large_document, {}]), [BATTING]
    )
    df = create_literal_df(
        spark, [(0, 2**24 + 1), (1, 0)], "delivery_id bigint, place int"
    )
    last_row, next_delivery_row = (
        derivation.with_ids(df, BATTING).sort("delivery_id").collect()
    )
    assert 0 < last_row.id < next_delivery_row.id


def test_merge_deliveries_is_idempotent(spark, warehouse):
    old_valuations = {"current": {"primary_position": "C", "z_scores": {"HR": 1}}}
    new_valuations = {
        "current": {"primary_position": "C", "z_scores": {"HR": 2, "SB": 3}}
    }
    initial_feeds = make_feeds(
        spark, player_feed=["{", make_batter(1, 1, valuations=old_valuations)]
    )
    updates = [
        make_batter(2, 2, valuations=new_valuations),
        make_batter(1, 9, valuations=new_valuations),
        make_batter(3, 3, name=None),
    ]
    initial_snapshot = load_dataset(initial_feeds, warehouse, OPTIONS)
    report = merge_deliveries(
        make_feeds(spark, player_feed=updates), warehouse, LATER_OPTIONS
    ).collect()
    snapshot = warehouse.snapshot()
    assert (BATTING.name, 1, 3, 0, 0, 1, 1, 1, 2) in report
    [original_id] = ids(initial_snapshot, BATTING.name)
    updated_row, inserted_row = sorted(
        snapshot[BATTING.name].select("player_id", "id", "HR", "created_at").collect()
    )
    assert (
        updated_row == (1, original_id, 9, OPTIONS.run_time)
        and inserted_row.id > original_id
    )
    player_by_valuation = dict(
        snapshot[tables.VALUATIONS.name].select("id", "player_id").collect()
    )
    details = snapshot[tables.VALUATION_DETAILS.name].collect()
    scores = sorted(
        (player_by_valuation[row.valuation_id], row.z_score) for row in details
    )
    assert scores == [(1, 1), (1, 3), (2, 2), (2, 3)]
    assert {row.reason for row in snapshot[QUARANTINE].collect()} == {
        "unreadable",
        "bad",
        "orphan",
    }
    merge_deliveries(make_feeds(spark, player_feed=updates), warehouse, LATER_OPTIONS)
    assert warehouse.snapshot().version == snapshot.version


def test_deliveries_are_reprocessed_for_new_season_or_after_table_change(
    spark, warehouse
):
    feeds = make_feeds(spark, player_feed=[make_batter(1, 1)])
    next_season_options = replace(LATER_OPTIONS, season=2027)

    def merge_and_get_counts(options):
        report = merge_deliveries(feeds, warehouse, options).collect()
        return {
            row.table_name: (row.rows_before, row.rows_after)
            for row in report
            if row.inserted
        }

    with warehouse.transaction() as transaction:
        load.reset_tables(transaction)
    assert merge_and_get_counts(LATER_OPTIONS) == {
        PLAYERS.name: (0, 1),
        BATTING.name: (0, 1),
    }
    assert merge_and_get_counts(next_season_options) == {BATTING.name: (1, 2)}
    with warehouse.transaction() as transaction:
        apply_changes(
            transaction, PLAYERS.name, transaction[PLAYERS.name], None, PLAYERS.key
        )
    assert merge_and_get_counts(next_season_options) == {PLAYERS.name: (0, 1)}


def test_load_recounts_after_stage_retries_and_fails_on_missing_rows(
    spark, warehouse, monkeypatch
):
    def simulate_row_loss(df, table, *args, with_audit_times=load.with_audit_times):
        return with_audit_times(
            df.filter("HR <> 5") if table is BATTING else df, table, *args
        )

    feeds = make_feeds(
        spark, player_feed=[make_batter(1, 3), make_batter(1, 4), make_batter(2, 5)]
    )
    monkeypatch.setattr(load, "observed", lambda _: {"rows": 99})
    monkeypatch.setattr(load, "with_audit_times", simulate_row_loss)
    expected_counts = "{'bad': 0, 'superseded': 1, 'orphaned': 0, 'stored': 1}"
    with pytest.raises(
        VerificationError,
        match=f"^{BATTING.name} was offered 3 rows .*{expected_counts}",
    ):
        load_dataset(feeds, warehouse, OPTIONS)
    assert not warehouse.snapshot()


def test_upsert_is_idempotent(spark, warehouse):
    initial_snapshot = load_tables(
        make_feeds(spark, player_feed=[make_batter(1, 10)]),
        warehouse,
        [BATTING],
        OPTIONS,
    )
    [original_id] = ids(initial_snapshot, BATTING.name)
    new_feeds = make_feeds(spark, player_feed=[make_batter(1, None), make_batter(2, 5)])
    for options in (LATER_OPTIONS, OPTIONS):
        incremental.upsert_rows(new_feeds, warehouse, BATTING, options)
        merged_df = warehouse.snapshot()[BATTING.name].select(
            "id", "player_id", "HR", "updated_at"
        )
        assert sorted(merged_df.collect()) == [
            (original_id, 1, None, OPTIONS.run_time),
            (original_id + 1, 2, 5, LATER_OPTIONS.run_time),
        ]


def test_upsert_supports_tables_without_surrogate_ids(spark, warehouse):
    def make_team_feeds(*id_name_pairs):
        teams = [
            {"team_id": team_id, "league_id": 1, "season_id": 2026, "team_name": name}
            for team_id, name in id_name_pairs
        ]
        return make_feeds(spark, roster_feed=teams)

    load_tables(make_team_feeds((1, "Old"), (2, "Same")), warehouse, [TEAMS], OPTIONS)
    incremental.upsert_rows(
        make_team_feeds((1, "New"), (3, "Third")), warehouse, TEAMS, LATER_OPTIONS
    )
    merged_df = warehouse.snapshot()[TEAMS.name].select("team_id", "team_name")
    assert sorted(merged_df.collect()) == [(1, "New"), (2, "Same"), (3, "Third")]


@pytest.mark.parametrize("table", [tables.VALUATION_DETAILS, MATCHUP_CATEGORIES])
def test_upsert_rejects_tables_without_stable_merge_key(spark, warehouse, table):
    with pytest.raises(ConfigurationError, match="only be loaded whole"):
        incremental.upsert_rows(make_feeds(spark), warehouse, table, OPTIONS)


def test_refresh_season_preserves_other_season_partitions(spark, warehouse):
    history_rows = [
        {
            "id": row_id,
            "player_id": 9,
            "season_id": season,
            "stat_period": "espn_current",
        }
        for row_id, season in enumerate([2024, 2025, 2026])
    ]
    incremental.partition_by_season(
        warehouse, BATTING, table_rows(spark, BATTING, history_rows)
    )
    old_partitions = warehouse.snapshot().folders(BATTING.name)[:2]

    def refresh_and_read(*documents):
        incremental.refresh_season(
            make_feeds(spark, player_feed=documents), warehouse, BATTING, LATER_OPTIONS
        )
        assert warehouse.snapshot().folders(BATTING.name)[:2] == old_partitions
        return warehouse.snapshot()[BATTING.name].select("season_id", "player_id")

    assert sorted(refresh_and_read(make_batter(1, 3)).collect()) == [
        (2024, 9),
        (2025, 9),
        (2026, 1),
    ]
    assert sorted(refresh_and_read().collect()) == [(2024, 9), (2025, 9)]


def test_merges_preserve_season_partitioning(spark, warehouse):
    old_row = {
        "id": 1,
        "player_id": 1,
        "season_id": 2025,
        "stat_period": "espn_current",
        "HR": 9.0,
    }
    incremental.partition_by_season(
        warehouse, BATTING, table_rows(spark, BATTING, [old_row])
    )
    [old_partition] = warehouse.snapshot().folders(BATTING.name)
    for merge_fn, documents in (
        (incremental.insert_new_rows, [make_batter(1, 1)]),
        (incremental.insert_new_rows, [make_batter(1, 2), make_batter(2, 2)]),
        (incremental.upsert_rows, [make_batter(2, 3)]),
    ):
        merge_fn(
            make_feeds(spark, player_feed=documents), warehouse, BATTING, LATER_OPTIONS
        )
    snapshot = warehouse.snapshot()
    batting_df = snapshot[BATTING.name].select("id", "season_id", "player_id", "HR")
    assert sorted(batting_df.collect()) == [
        (1, 2025, 1, 9),
        (2, 2026, 1, 1),
        (3, 2026, 2, 3),
    ]
    unchanged_partition, rewritten_partition = snapshot.folders(BATTING.name)
    assert unchanged_partition == old_partition and rewritten_partition.endswith(
        "season_id=2026"
    )


def test_first_refresh_partitions_loaded_table_by_season(spark, warehouse):
    feeds = make_feeds(spark, player_feed=[make_batter(1, 3)])
    initial_snapshot = load_tables(
        feeds, warehouse, [BATTING], replace(OPTIONS, season=2025)
    )
    [original_id] = ids(initial_snapshot, BATTING.name)
    incremental.refresh_season(feeds, warehouse, BATTING, LATER_OPTIONS)
    snapshot = warehouse.snapshot()
    seasons_df = snapshot[BATTING.name].select("season_id", "id")
    assert sorted(seasons_df.collect()) == [
        (2025, original_id),
        (2026, original_id + 1),
    ]
    assert [folder[-14:] for folder in snapshot.folders(BATTING.name)] == [
        "season_id=2025",
        "season_id=2026",
    ]
