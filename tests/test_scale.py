"""Test query plan properties that matter at scale: skew, parse counts, pruning and pushdown."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from fieldhouse.functions.json import parse_strict
from fieldhouse.model.tables import BATTING, MATCHUPS, ROSTER_SLOTS, TEAMS
from fieldhouse.operators.conflicts import keep_first_per_key
from fieldhouse.operators.conform import (
    IS_INVALID,
    VIOLATIONS,
    build_check,
    violations_array_sql,
)
from fieldhouse.operators.integrity import flag_orphans
from fieldhouse.operators.joins import build_range_predicate, lookup
from fieldhouse.plans.derive import Derivation
from fieldhouse.plans.incremental import partition_by_season
from fieldhouse.queries import loading, reporting
from fieldhouse.queries.inputs import read_stored_table
from fieldhouse.sources.feeds import FeedFolder
from tests.support.fixtures import get_sample_dir
from tests.support.measure import count_jobs

# Lower the thresholds so that Spark plans a few megabytes as it would terabytes by default.
MINI_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


@pytest.fixture
def hot_rows(spark):
    """Return a DataFrame with a third of its rows on one key and auto-broadcast joins disabled."""
    session = spark.newSession()
    for name, value in MINI_CLUSTER_CONF.items():
        session.conf.set(name, value)
    return session.range(150_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def compute_max_task_fraction(df):
    """Return the largest task's fraction of rows when `df` is grouped by key, as most joins are."""
    counts_df = df.groupBy("key", spark_partition_id().alias("task")).agg(
        count("id").alias("n")
    )
    task_sizes = [size for _, size in counts_df.groupBy("task").sum("n").collect()]
    return max(task_sizes) / sum(task_sizes)


def test_lookup_splits_skewed_key_unlike_regular_join(hot_rows):
    max_ids_df = hot_rows.groupBy("key").agg(F.max("id").alias("last"))
    assert (
        compute_max_task_fraction(hot_rows.join(max_ids_df, "key").filter("id <= last"))
        > 0.33
    )
    assert (
        compute_max_task_fraction(
            lookup(hot_rows, max_ids_df, "key").filter("id <= last")
        )
        < 0.1
    )


def test_lookup_returns_same_rows_as_regular_join(spark):
    left_df = spark.sql(
        "SELECT * FROM VALUES (1L, 'a'), (2L, 'b'), (NULL, 'c') AS t(key, ours)"
    )
    right_df = spark.sql("SELECT * FROM VALUES (1, 'x'), (NULL, 'y') AS t(key, theirs)")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert set(lookup(left_df, right_df, "key", how).collect()) == set(
            left_df.join(right_df, "key", how).collect()
        )


def test_duplicate_keys_are_dropped_before_shuffle(hot_rows, capsys):
    plan = get_query_plan(keep_first_per_key(hot_rows, ["key"], ["id"]), capsys)
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


@pytest.mark.parametrize("table", [TEAMS, MATCHUPS], ids=lambda table: table.name)
def test_filters_do_not_duplicate_json_parsing(spark, data_dir, capsys, table):
    filtered_df = (
        Derivation(FeedFolder(spark, data_dir), [table])
        .kept(table)
        .filter("league_id > 0")
    )
    parse_sql = parse_strict("doc", {"league_id": "bigint"})
    assert get_query_plan(filtered_df, capsys).count("from_json(") == parse_sql.count(
        "from_json("
    )


def test_report_prunes_columns_and_pushes_down_filters(spark, dataset, capsys):
    plan = get_query_plan(
        reporting.top_hr_hitters(spark, dataset.warehouse.root.uri), capsys
    )
    assert (
        "EqualTo(stat_period,espn_current)" in plan and "TakeOrderedAndProject" in plan
    )
    key_fields = "player_id:bigint,stat_period:string"
    assert f"struct<{key_fields},HR:double,RBI:double,AVG:double>" in plan
    assert re.search(r"PartitionFilters: .*season_id#\d+ = 2026", plan)


def test_season_filter_prunes_history_partitions(spark, data_dir, warehouse, capsys):
    partition_by_season(warehouse, BATTING, read_stored_table(spark, data_dir, BATTING))
    plan = get_query_plan(
        warehouse.snapshot()[BATTING.name].filter("season_id = 2025"), capsys
    )
    assert re.search(r"PartitionFilters: .*season_id#\d+ = 2025", plan)


def test_range_predicate_covers_ids_within_range_limit(spark):
    ids_df = spark.sql(
        "SELECT explode(array(-5, 3, 4, 900000, 900010, 5000000000)) AS id"
    )
    assert build_range_predicate(ids_df, "id", ranges=2) == (
        "id >= -5L AND id <= 900010L OR id >= 5000000000L AND id <= 5000000000L"
    )
    assert build_range_predicate(ids_df.limit(0), "id") == "false"


def test_load_reads_only_required_columns_from_parsed_feed(spark, data_dir, capsys):
    with Derivation(
        FeedFolder(spark, data_dir), [TEAMS, ROSTER_SLOTS]
    ).parsed_once() as derivation:
        plan = get_query_plan(derivation.kept(TEAMS), capsys)
    assert not re.search("from_json|InMemoryTableScan|entries", plan)


def test_flag_orphans_avoids_shuffle_when_parents_exceed_broadcast_threshold(
    spark, capsys
):
    foreign_keys = ROSTER_SLOTS.foreign_keys
    parent_dfs = {
        fk.parent.name: spark.range(2_000_000).toDF(fk.parent.row_id)
        for fk in foreign_keys
    }
    child_df = spark.range(-2, 8).selectExpr(
        "id",
        *(f"nullif(id, 0) AS {fk.column}" for fk in foreign_keys),
        f"{violations_array_sql([build_check('id', 'none', 'id', when='false')])} AS {VIOLATIONS}",
    )
    flagged_df = flag_orphans(child_df.union(child_df), ROSTER_SLOTS, parent_dfs)
    assert "hashpartitioning" not in get_query_plan(flagged_df, capsys)
    orphans = flagged_df.filter(IS_INVALID).select("id", F.size(VIOLATIONS)).collect()
    assert sorted(orphans) == [(key, len(foreign_keys)) for key in (-2, -2, -1, -1)]


def test_load_with_id_conflict_chains_has_bounded_job_count(spark):
    assert (
        count_jobs(
            spark, lambda: loading.load_players(spark, str(get_sample_dir("sf0.1")))
        )
        < 30
    )


@pytest.mark.parametrize(
    "report",
    [reporting.best_free_agents, reporting.fantasy_points, reporting.player_ownership],
    ids=lambda report: report.__name__,
)
def test_reports_use_equi_joins_and_no_python_udfs(spark, dataset, capsys, report):
    plan = get_query_plan(report(spark, dataset.warehouse.root.uri), capsys)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|InArrow", plan)
