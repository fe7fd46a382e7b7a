"""Live batting stats: keep the latest record by fetch time, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldhouse.model.tables import BATTING
from fieldhouse.operators.conform import IS_VALID, VIOLATIONS
from fieldhouse.plans.derive import Derivation
from fieldhouse.sources.warehouse import Transaction, Warehouse
from fieldhouse.streaming.live import (
    LiveTable,
    start_stream,
    latest_record_rule,
    with_quarantine,
)

LIVE_BATTING = LiveTable("live_batting", latest_record_rule(BATTING.key))


def start_batting_stream(
    player_stream: DataFrame,
    warehouse: Warehouse,
    season: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts all 72 stats and their source delivery into `LIVE_BATTING`."""

    def upsert_batting(derivation: Derivation, transaction: Transaction) -> None:
        valid_df = derivation.checked(BATTING).filter(IS_VALID)
        LIVE_BATTING.upsert(
            transaction, valid_df.drop(VIOLATIONS, "file_name", "place")
        )

    process_batch = with_quarantine(BATTING, upsert_batting, season)
    return start_stream(
        player_stream, warehouse, LIVE_BATTING.name, process_batch, interval
    )
