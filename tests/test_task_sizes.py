"""Test that larger inputs increase the task count rather than the size of each task."""

from pyspark.sql.functions import spark_partition_id

from fieldhouse.audits.consistency import matchup_score_audit
from fieldhouse.model.tables import MATCHUP_CATEGORIES, MATCHUPS
from fieldhouse.plans import derive
from fieldhouse.queries.inputs import read_table_list
from fieldhouse.session import materialize_in_small_partitions
from tests.support.build import make_feeds


def test_score_audit_avoids_broadcast_joins(spark, data_dir, capsys):
    matchup_score_audit(
        *read_table_list(spark, data_dir, MATCHUPS, MATCHUP_CATEGORIES)
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_large_schedule_split_is_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(derive, "TASK_ROWS", 4000)
    for count in (50, 400):
        schedules = [
            {"matchups": [{"matchup_id": n, "is_bye_week": True}]} for n in range(count)
        ]
        feed_df = make_feeds(spark, schedule_feed=schedules)["schedule_feed"].coalesce(
            1
        )
        derivation = derive.Derivation({"schedule_feed": feed_df}, [MATCHUP_CATEGORIES])
        counts_df = (
            derivation.in_portions("schedule_feed")
            .groupBy(spark_partition_id())
            .count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
        assert sum(partition_sizes) == count and max(partition_sizes) <= 25


def test_small_partitions_are_independent_of_session_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    keys_df = session.range(1_000_000).selectExpr("xxhash64(id) AS key").distinct()
    tasks_df = materialize_in_small_partitions(
        keys_df.selectExpr("spark_partition_id() AS task")
    )
    partition_sizes = [size for _, size in tasks_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 1_000_000 and len(partition_sizes) > 1
