"""Compare streaming results with batch results under out-of-order input and restarts."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from fieldhouse.audits.health import verify_copies
from fieldhouse.model.tables import BATTING, QUARANTINE
from fieldhouse.operators.merge_rule import MergeRule
from fieldhouse.sources.feeds import stream_feed
from fieldhouse.sources.warehouse import Transaction
from fieldhouse.streaming import batting, matchups, monitor, rosters
from fieldhouse.streaming.live import LiveTable
from tests.support.build import make_delivery, write_feed_file
from tests.support.compare import assert_same_rows, group_by
from tests.support.plain_streams import (
    get_current_batting,
    get_current_records,
    current_slots,
    compute_daily_counts,
)


@pytest.fixture
def replay(spark, plain, tmp_path):
    """Replay shuffled feed rows in two batches, restarting the stream for each batch."""

    def replay_feeds(start_stream, *feeds):
        shuffled_rows = {feed: list(plain.file(feed)) for feed in feeds}
        for rows in shuffled_rows.values():
            random.Random(5).shuffle(rows)
        for batch_index in range(2):
            for feed, rows in shuffled_rows.items():
                write_feed_file(tmp_path, feed, rows[batch_index::2])
            start_stream(
                *(stream_feed(spark, tmp_path, feed) for feed in feeds)
            ).awaitTermination()

    return replay_feeds


def test_live_batting(plain, warehouse, replay):
    replay(
        lambda stream: batting.start_batting_stream(stream, warehouse, 2026),
        "player_feed",
    )
    live_df = warehouse.snapshot()[batting.LIVE_BATTING.name]
    assert set(live_df.columns) > set(BATTING.columns)
    assert_same_rows(live_df, get_current_batting(plain), width=77)
    assert dict(
        warehouse.snapshot()[QUARANTINE].groupBy("reason").count().collect()
    ) == {
        "bad": len(plain.offered(BATTING.name)) - len(plain.good(BATTING.name)),
        "unreadable": len(plain.deliveries("player_feed"))
        - len(plain.readable("player_feed")),
    }


def test_live_rosters(plain, warehouse, replay):
    replay(lambda stream: rosters.start_roster_stream(stream, warehouse), "roster_feed")
    slots_df = rosters.get_current_slots(warehouse.snapshot())
    assert_same_rows(
        slots_df, current_slots(plain), ["eligible_date_by_position"], width=11
    )


def test_live_matchup_records(plain, warehouse, replay):
    replay(
        lambda stream: matchups.start_matchup_stream(stream, warehouse), "schedule_feed"
    )
    assert_same_rows(
        warehouse.snapshot()[matchups.LIVE_RECORDS.name], get_current_records(plain)
    )
    counts_df = verify_copies(warehouse.spark, {"live": warehouse.root.uri})
    counts = dict(counts_df.select("table_name", "row_count").collect())
    assert counts[matchups.LIVE_MATCHUPS.name] == len(
        group_by(plain.good("matchups"), "matchup_id")
    )


def test_compaction_preserves_delivery_counts(plain, warehouse, replay, monkeypatch):
    def start_stream(*streams):
        streams_by_feed = dict(zip(monitor.MONITORED_FEEDS, streams, strict=True))
        return monitor.start_delivery_stream(streams_by_feed, warehouse)

    monkeypatch.setattr(
        monitor, "LIVE_DELIVERIES", replace(monitor.LIVE_DELIVERIES, fan_in=2)
    )
    replay(start_stream, *monitor.MONITORED_FEEDS)
    assert len(warehouse.snapshot().folders(monitor.LIVE_DELIVERIES.name)) == 1
    assert_same_rows(
        monitor.get_daily_counts(warehouse.snapshot()),
        compute_daily_counts(plain),
        width=8,
    )


def test_compaction_limits_part_count_and_rarely_rewrites_old_parts(spark, warehouse):
    table = LiveTable("numbers", MergeRule(["id"], latest=["id"]), fan_in=2)
    folders_by_batch = []
    for batch_index in range(7):
        with warehouse.transaction() as transaction:
            table.upsert(transaction, spark.range(batch_index, batch_index + 2))
        folders_by_batch.append(transaction.folders(table.name))
    assert [len(folders) for folders in folders_by_batch] == [1, 1, 2, 1, 2, 2, 3]
    assert folders_by_batch[-1][0] == folders_by_batch[3][0]
    assert sorted(row.id for row in warehouse.snapshot()[table.name].collect()) == list(
        range(8)
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_batch_is_counted_exactly_once_after_stream_failure(
    spark, warehouse, tmp_path, monkeypatch, committed
):
    def run_stream():
        streams = {
            "league_feed": stream_feed(
                spark, tmp_path, "league_feed", files_per_batch=1
            )
        }
        monitor.start_delivery_stream(streams, warehouse).awaitTermination()

    def fail_on_commit(transaction, original_commit=Transaction.commit):
        if committed:
            original_commit(transaction)
        raise OSError("power cut")

    write_feed_file(
        tmp_path, "league_feed", [make_delivery(1, {}), make_delivery(2, "é")]
    )
    write_feed_file(tmp_path, "league_feed", [make_delivery(3, {})])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "commit", fail_on_commit)
        run_stream()
    run_stream()
    [counts] = monitor.get_daily_counts(warehouse.snapshot()).collect()
    assert (counts.deliveries, counts.files, counts.unreadable, counts.doc_bytes) == (
        3,
        1,
        1,
        6,
    )
