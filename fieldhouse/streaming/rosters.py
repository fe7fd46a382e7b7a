"""Live rosters: each newer file replaces its team's whole roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldhouse.model.tables import ROSTER_SLOTS
from fieldhouse.plans.derive import Derivation
from fieldhouse.reports.rosters import (
    TEAM_SEASON_KEY,
    build_lineups,
    get_roster_snapshots,
)
from fieldhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from fieldhouse.streaming.live import (
    LiveTable,
    start_stream,
    latest_record_rule,
    with_quarantine,
)

_SLOT_COLUMNS = [
    name for name in ROSTER_SLOTS.columns if name not in (*TEAM_SEASON_KEY, "league_id")
]

# A team's slots are stored in one array, so they update atomically. An empty roster still has a
# row, which prevents late-arriving older files from overwriting it.
LIVE_ROSTERS = LiveTable("live_rosters", latest_record_rule(TEAM_SEASON_KEY))


def start_roster_stream(
    roster_stream: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts roster snapshots into `LIVE_ROSTERS`."""

    def upsert_rosters(derivation: Derivation, transaction: Transaction) -> None:
        slots_df = build_lineups(derivation, _SLOT_COLUMNS)
        LIVE_ROSTERS.upsert(
            transaction,
            get_roster_snapshots(derivation).join(slots_df, "delivery_id", "left"),
        )

    process_batch = with_quarantine(ROSTER_SLOTS, upsert_rosters)
    return start_stream(
        roster_stream, warehouse, LIVE_ROSTERS.name, process_batch, interval
    )


def get_current_slots(snapshot: Snapshot) -> DataFrame:
    """Return one row per slot in each team's current roster."""
    return snapshot[LIVE_ROSTERS.name].selectExpr("* EXCEPT (slots)", "inline(slots)")
