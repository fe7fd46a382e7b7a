"""Tests for the per-row cost of a full load: data retained, shuffled and written."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation

from fieldhouse.errors import VerificationError
from fieldhouse.model.tables import DATA_TABLES, ROSTER_SLOTS, VALUATION_DETAILS
from fieldhouse.operators import integrity
from fieldhouse.operators.conform import IS_INVALID
from fieldhouse.plans import derive, load
from fieldhouse.plans.catch_up import merge_deliveries
from fieldhouse.plans.derive import Derivation
from fieldhouse.queries.inputs import OPTIONS
from fieldhouse.session import tuned
from fieldhouse.sources.layout import Layout, _z_order_expr
from tests.support.build import make_feeds
from tests.support.compare import local_path
from tests.support.measure import list_table_files

ROSTER = {
    "team_id": 1,
    "league_id": 2,
    "season_id": 2026,
    "c": {"player_id": 3, "name": "Only In The Biography"},
    "bench": [
        {"player_id": 4, "lineup_slot": None},
        {"player_id": 3},
        {"player_id": 5},
    ],
}


def test_parsed_rosters_exclude_biography_fields(spark):
    derivation = Derivation(make_feeds(spark, roster_feed=[ROSTER]), [ROSTER_SLOTS])
    assert "Biography" not in str(derivation.documents["roster_feed"].collect())


def test_ids_are_assigned_before_first_shuffle(spark, capsys):
    derivation = Derivation(
        make_feeds(spark, roster_feed=[ROSTER, ROSTER]), [ROSTER_SLOTS]
    )
    observed_df = derivation.tallied(ROSTER_SLOTS, Observation())
    observed_df.explain("formatted")
    last_shuffle = re.findall(r"\(\d+\) Exchange\nInput.*", capsys.readouterr().out)[-1]
    assert "player_id#" in last_shuffle and "file_name" not in observed_df.columns
    expected_df = derivation.with_ids(derivation.resolved(ROSTER_SLOTS), ROSTER_SLOTS)
    columns = ["id", "delivery_id", *ROSTER_SLOTS.columns]
    actual = sorted(observed_df.select(columns).collect())
    assert len(actual) == 4 and actual == sorted(expected_df.select(columns).collect())


def test_load_fails_on_duplicate_delivery_ids(spark, warehouse):
    feeds = make_feeds(spark, roster_feed=[ROSTER])
    feeds["roster_feed"] = feeds["roster_feed"].union(feeds["roster_feed"])
    with pytest.raises(VerificationError, match="was offered 8 rows"):
        load.load_dataset(feeds, warehouse, OPTIONS)


def test_z_order_interleaves_bits(spark):
    hashes_df = spark.sql(
        "SELECT * FROM VALUES (65535, 0), (0, 65535), (5, 3) AS t(a, b)"
    )
    z_values = [
        z_value
        for (z_value,) in hashes_df.selectExpr(_z_order_expr(["a", "b"])).collect()
    ]
    assert z_values == [0x55555555, 0xAAAAAAAA, 0b011011]


def test_tuning_respects_and_restores_session_config(spark):
    session = spark.newSession()
    explicit_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.set(explicit_key, "5m")
    with tuned(session):
        assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
            "5m",
            "8000",
        )
    assert (session.conf.get(explicit_key), session.conf.get(unset_key, None)) == (
        "5m",
        None,
    )


@pytest.mark.parametrize("copies", [0, 5000])
def test_single_shuffle_is_disabled_for_skewed_player_ids(spark, monkeypatch, copies):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    players = [{"id_espn": player_id} for player_id in [*range(5000), *[7] * copies]]
    derivation = Derivation(make_feeds(spark, player_feed=players), [VALUATION_DETAILS])
    layout = Layout(buckets={"player_id": 16})
    assert load._can_use_single_shuffle(derivation, VALUATION_DETAILS, layout) == (
        not copies
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_orphans_are_flagged_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(integrity, "BROADCAST_IDS", limit)
    derivation = Derivation(make_feeds(spark, roster_feed=[ROSTER]), [ROSTER_SLOTS])
    foreign_keys = ROSTER_SLOTS.foreign_keys
    parents = {
        fk.parent.name: spark.range(4).toDF(fk.parent.row_id) for fk in foreign_keys
    }
    slots_df = derivation.checked(ROSTER_SLOTS)
    references = derivation.references(ROSTER_SLOTS)
    orphans_df = integrity.flag_orphans(
        slots_df, ROSTER_SLOTS, parents, references
    ).filter(IS_INVALID)
    assert sorted(row.player_id for row in orphans_df.collect()) == [4, 5]


@pytest.mark.parametrize(("splits", "limit"), [(1, 100), (4, 100), (4, 0)])
def test_large_feed_ids_are_assigned_once_for_all_tables(
    spark, monkeypatch, capsys, splits, limit
):
    rosters_df = make_feeds(spark, roster_feed=[ROSTER] * 8)["roster_feed"].repartition(
        splits
    )
    derivation = Derivation({"roster_feed": rosters_df}, [ROSTER_SLOTS])
    columns = ["id", "delivery_id", "player_id"]
    expected_df = derivation.with_ids(derivation.checked(ROSTER_SLOTS), ROSTER_SLOTS)
    monkeypatch.setattr(derive, "TASK_ROWS", 40)
    monkeypatch.setattr(derive, "BROADCAST_IDS", limit)
    with derivation.parsed_once([ROSTER_SLOTS]):
        candidates_df = derivation.contenders(ROSTER_SLOTS)
        candidates_df.explain()
        actual = sorted(candidates_df.select(columns).collect())
    assert "Join" not in capsys.readouterr().out
    assert len(actual) == 32 and actual == sorted(expected_df.select(columns).collect())


def test_merge_assigns_ids_without_a_join(spark, dataset_copy, monkeypatch):
    monkeypatch.delattr(Derivation, "with_ids")
    player = {
        "id_espn": -7,
        "name": "New",
        "stats": {"espn": {"current_season": {"AB": 4}}},
    }
    [max_id] = (
        dataset_copy.snapshot()["player_stats_batting"].selectExpr("max(id)").first()
    )
    merge_deliveries(make_feeds(spark, player_feed=[player]), dataset_copy, OPTIONS)
    inserted_df = dataset_copy.snapshot()["player_stats_batting"].filter(
        f"id > {max_id}"
    )
    assert inserted_df.select("player_id", "AB").collect() == [(-7, 4)]


@pytest.mark.parametrize("open_files", ["0", "2", "8"])
def test_deduplication_and_z_ordering_share_one_sort(
    spark, warehouse, capsys, open_files
):
    bench = [{"player_id": player_id} for player_id in range(30)]
    rosters = [
        {**ROSTER, "team_id": n, "season_id": n % 3, "bench": bench} for n in range(20)
    ]
    derivation = Derivation(make_feeds(spark, roster_feed=rosters), [ROSTER_SLOTS])
    foreign_keys = ROSTER_SLOTS.foreign_keys
    layout = Layout("season_id", {"team_id": 2, "player_id": 2})
    parents = {
        fk.parent.name: spark.range(30).toDF(fk.parent.row_id) for fk in foreign_keys
    }
    slots_df = load._validate_and_deduplicate_in_buckets(
        parents, derivation, ROSTER_SLOTS, layout, Observation()
    )
    layout.arrange(slots_df, layout.levels(slots_df.columns), gathered=True).explain()
    post_shuffle_plan, _, _ = capsys.readouterr().out.partition("- Exchange ")
    assert post_shuffle_plan.count("- Sort ") == 1

    settings = dict.fromkeys(load._CONCURRENT_WRITERS_CONF, open_files)
    with tuned(spark, settings), warehouse.transaction() as transaction:
        folders = transaction.write_split(
            ROSTER_SLOTS.name, slots_df, layout, gathered=True
        )
    row_count = 0
    for folder in folders:
        [file] = local_path(warehouse.root.child(folder)).glob("*.parquet")
        hashes = (
            pq.ParquetFile(file).read(list(layout.hash_columns.values())).to_pydict()
        )
        hash_pairs = zip(*hashes.values(), strict=True)
        z_values = [
            int(f"{team:b}", 4) + 2 * int(f"{player:b}", 4)
            for team, player in hash_pairs
        ]
        assert z_values == sorted(z_values)
        row_count += len(z_values)
    assert row_count == len(rosters) * len(bench)
