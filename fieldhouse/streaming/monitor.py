"""Monitor incoming league files for volume, redeliveries and parse failures per day and league."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fieldhouse.functions.sql import literal
from fieldhouse.operators.frames import union_all
from fieldhouse.operators.merge_rule import MergeRule
from fieldhouse.shredding.documents import parse_documents
from fieldhouse.sources.feeds import LEAGUE_FEED, ROSTER_FEED, SCHEDULE_FEED, Feeds
from fieldhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from fieldhouse.streaming.live import LiveTable, start_stream

MONITORED_FEEDS = (LEAGUE_FEED, ROSTER_FEED, SCHEDULE_FEED)
_DAILY_KEY = ["feed", "feed_league_id", "fetch_date"]
_AGGREGATE_EXPRS = (
    "sum(deliveries) AS deliveries",
    "sum(unreadable) AS unreadable",
    "sum(doc_bytes) AS doc_bytes",
    "max(last_fetched_at) AS last_fetched_at",
)

# Aggregate per file so the distinct file count stays exact without storing a set.
LIVE_DELIVERIES = LiveTable(
    "live_deliveries", MergeRule([*_DAILY_KEY, "file_name"], totals=_AGGREGATE_EXPRS)
)


def start_delivery_stream(
    streams: Feeds, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `LIVE_DELIVERIES` for the given feeds."""

    def upsert_metrics(batch_df: DataFrame, transaction: Transaction) -> None:
        with_size_df = batch_df.selectExpr(
            "*", "bigint(coalesce(octet_length(doc), 0)) AS doc_bytes"
        )
        metrics_df = parse_documents(with_size_df).selectExpr(
            "feed",
            "feed_league_id",
            "date(fetched_at) AS fetch_date",
            "file_name",
            "1L AS deliveries",
            "IF(readable, 0L, 1L) AS unreadable",
            "doc_bytes",
            "fetched_at AS last_fetched_at",
        )
        LIVE_DELIVERIES.upsert(transaction, metrics_df)

    tagged_streams = (
        df.selectExpr(f"{literal(name)} AS feed", "*") for name, df in streams.items()
    )
    return start_stream(
        union_all(tagged_streams),
        warehouse,
        LIVE_DELIVERIES.name,
        upsert_metrics,
        interval,
    )


def get_daily_counts(snapshot: Snapshot) -> DataFrame:
    """Return delivery metrics per feed, league and fetch date."""
    deliveries_agg, *other_aggs = map(expr, _AGGREGATE_EXPRS)
    daily_groups = snapshot[LIVE_DELIVERIES.name].groupBy(*_DAILY_KEY)
    return daily_groups.agg(deliveries_agg, expr("count(*) AS files"), *other_aggs)
