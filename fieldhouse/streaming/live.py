"""Shared streaming utilities: merge-on-read tables and exactly-once micro-batch commits.

Late records must never be dropped, so there is no watermark to bound Spark's state store.
State is kept in the warehouse tables instead, where it can also be queried.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldhouse.model.spec import Table
from fieldhouse.model.tables import QUARANTINE
from fieldhouse.operators.merge_rule import MergeRule
from fieldhouse.plans.derive import Derivation
from fieldhouse.plans.quarantine import build_quarantine_entries
from fieldhouse.session import concurrent_jobs
from fieldhouse.shredding import SHREDDERS
from fieldhouse.sources.feeds import repartition_if_needed
from fieldhouse.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class LiveTable:
    """A table that is upserted by appending each batch's changes as a separate part.

    The commit records the `merge` rule, so every reader of the warehouse gets one row per key.
    When a level reaches `fan_in` parts, they are compacted into one part at the next level. This
    tiered compaction keeps both read and write amplification logarithmic in the number of
    batches. Without a rule, the table is append-only.
    """

    name: str
    merge: MergeRule | None = None
    fan_in: int = 8

    def upsert(self, transaction: Transaction, changes_df: DataFrame) -> None:
        """Upsert one batch of changes. Files are sorted by key, so lookups skip most pages."""
        parts_to_compact: list[str] = []
        for level in count():
            level_parts = [
                part
                for part in transaction.parts(self.name)
                if part.startswith(f"{level}:")
            ]
            if len(level_parts) + 1 < self.fan_in:
                break
            parts_to_compact += level_parts
        if parts_to_compact:
            changes_df = changes_df.unionByName(
                transaction.read(self.name, parts_to_compact)
            )
        rule = self.merge
        part = f"{level}:{transaction.version}"
        df = (
            rule(changes_df).sortWithinPartitions(*rule.key)
            if rule
            else changes_df.hint("rebalance")
        )
        transaction.append(self.name, df, part, replacing=parts_to_compact)
        if rule:
            transaction.merge_on_read(self.name, rule)


_LIVE_QUARANTINE = LiveTable(QUARANTINE)


def latest_record_rule(key: Sequence[str], *tie_breakers: str) -> MergeRule:
    """Return a merge rule that keeps the latest row per key, by fetch time and then delivery ID."""
    return MergeRule(key, latest=("fetched_at", "delivery_id"), earliest=tie_breakers)


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the warehouse in one commit, exactly once.

    The commit records the batch ID, so a batch that Spark replays after a restart is skipped. With
    a trigger `interval` such as '1 minute' the query runs indefinitely; without one, it stops
    after processing all available data.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.snapshot().notes.get(last_batch_key) == batch_id:
            return
        with warehouse.transaction() as transaction:
            process_batch(repartition_if_needed(batch_df), transaction)
            transaction.notes[last_batch_key] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", warehouse.root.child(f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def with_quarantine(
    table: Table,
    handler: Callable[[Derivation, Transaction], None],
    season: int | None = None,
) -> Callable[[DataFrame, Transaction], None]:
    """Build a `start_stream` callback that parses a batch once for `handler` and the quarantine."""

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        derivation = Derivation({SHREDDERS[table].feed: batch_df}, [table], season)
        with derivation.parsed_once(), concurrent_jobs(batch_df.sparkSession) as submit:
            submit(
                _LIVE_QUARANTINE.upsert,
                transaction,
                build_quarantine_entries(derivation),
            )
            handler(derivation, transaction)

    return process_batch
