"""Live matchups and win-loss records: a redelivered schedule corrects earlier results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldhouse.model.tables import MATCHUPS
from fieldhouse.operators.conform import IS_VALID, VIOLATIONS
from fieldhouse.operators.joins import build_range_predicate, lookup
from fieldhouse.operators.merge_rule import MergeRule
from fieldhouse.plans.derive import Derivation
from fieldhouse.reports.common import unpivot_matchup_sides
from fieldhouse.session import materialize
from fieldhouse.sources.warehouse import Transaction, Warehouse
from fieldhouse.streaming.live import (
    LiveTable,
    start_stream,
    latest_record_rule,
    with_quarantine,
)

_TEAM_KEY = ["league_id", "season_id", "team_id"]
_OUTCOMES = ("won", "lost", "undecided", "byes")
_OUTCOME_EXPR = """CASE WHEN is_bye_week THEN 'byes' WHEN winner_id IS NULL THEN 'undecided'
    WHEN winner_id = team_id THEN 'won' ELSE 'lost' END"""
_latest_matchup_rule = latest_record_rule(MATCHUPS.key, "place")
_team_totals_rule = MergeRule(
    _TEAM_KEY,
    totals=[f"sum({name}) AS {name}" for name in _OUTCOMES],
    having=" OR ".join(f"{name} <> 0" for name in _OUTCOMES),
)

LIVE_MATCHUPS = LiveTable("live_matchups", _latest_matchup_rule)
LIVE_RECORDS = LiveTable("live_team_records", _team_totals_rule)


def start_matchup_stream(
    schedule_stream: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that atomically updates `LIVE_MATCHUPS` and the team totals in `LIVE_RECORDS`.

    Totals are maintained incrementally: each batch retracts its matchups' previous outcomes and
    adds the current ones. Stored matchups are read with a range filter on the batch's matchup IDs.
    """

    def upsert_matchups(derivation: Derivation, transaction: Transaction) -> None:
        incoming_df = (
            derivation.checked(MATCHUPS).filter(IS_VALID).drop(VIOLATIONS, "file_name")
        )
        existing_df = incoming_df.limit(0)
        if LIVE_MATCHUPS.name in transaction:
            keys_df = materialize(incoming_df.select("matchup_id").distinct())
            candidates_df = transaction[LIVE_MATCHUPS.name].filter(
                build_range_predicate(keys_df, "matchup_id")
            )
            existing_df = materialize(
                lookup(candidates_df, keys_df, "matchup_id", "left_semi")
            )
        merged_df = _latest_matchup_rule(incoming_df.unionByName(existing_df))
        LIVE_RECORDS.upsert(
            transaction,
            _signed_outcome_counts(merged_df, 1).union(
                _signed_outcome_counts(existing_df, -1)
            ),
        )
        LIVE_MATCHUPS.upsert(transaction, incoming_df)

    process_batch = with_quarantine(MATCHUPS, upsert_matchups)
    return start_stream(
        schedule_stream, warehouse, LIVE_MATCHUPS.name, process_batch, interval
    )


def _signed_outcome_counts(matchups_df: DataFrame, sign: int) -> DataFrame:
    count_exprs = (
        f"IF({_OUTCOME_EXPR} = '{name}', {sign}L, 0L) AS {name}" for name in _OUTCOMES
    )
    return unpivot_matchup_sides(matchups_df).selectExpr(*_TEAM_KEY, *count_exprs)
