"""End-to-end refresh pipeline: load, export, publish and replicate, resumable between stages."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.errors import ConfigurationError
from fieldhouse.model.spec import SEASON_COLUMN
from fieldhouse.model.tables import MANIFEST, TABLES_BY_NAME
from fieldhouse.operators.frames import count_table_rows
from fieldhouse.plans.export import export_tables
from fieldhouse.plans.load import PROGRESS_KEY, LoadOptions, load_dataset
from fieldhouse.plans.manifest import read_unverified_tables
from fieldhouse.plans.publish import publish_tables, diff_published_seasons
from fieldhouse.plans.replicate import replicate
from fieldhouse.sources.copies import (
    Tables,
    list_dataset_tables,
    is_jdbc_url,
    open_dataset,
)
from fieldhouse.sources.feeds import Feeds
from fieldhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "export", "publish", "replicate")


@dataclass(frozen=True)
class Locations:
    """Output locations for a refresh. `replica` is a warehouse directory or a JDBC URL."""

    warehouse: str
    export: str
    store: str
    replica: str | None = None
    key_prefix: str = ""


def export_and_publish(
    spark: SparkSession,
    source: Tables,
    locations: Locations,
    names: Sequence[str] = tuple(TABLES_BY_NAME),
) -> int:
    """Refresh the published files and manifest from stored tables, and return the bytes uploaded."""
    exported = export_tables(source, Warehouse(spark, locations.export), names)
    manifest_warehouse = Warehouse(spark, locations.warehouse)
    return publish_tables(
        exported, locations.store, manifest_warehouse, names, locations.key_prefix
    )


def publish_seasons(
    spark: SparkSession,
    source: Tables,
    locations: Locations,
    names: Sequence[str] | None = None,
    resend: bool = False,
) -> DataFrame:
    """Export and publish tables partitioned by season, uploading only the changed partitions.

    Defaults to all tables with a season column. Returns the publish status of each season.
    """
    candidates = names or list_dataset_tables(source)
    season_tables = [
        name for name in candidates if SEASON_COLUMN in source[name].columns
    ]
    if not season_tables or (names and len(season_tables) < len(names)):
        raise ConfigurationError(
            f"Only tables with a {SEASON_COLUMN} can be published by season"
        )
    warehouse = Warehouse(spark, locations.warehouse)
    before = warehouse.snapshot(patience=0)
    exported = export_tables(
        source, Warehouse(spark, locations.export), season_tables, by_season=True
    )
    publish_tables(
        exported,
        locations.store,
        warehouse,
        season_tables,
        locations.key_prefix,
        resend=resend,
    )
    return diff_published_seasons(before, warehouse.snapshot(), season_tables)


def load_and_sync(
    spark: SparkSession,
    feeds: Feeds,
    locations: Locations,
    options: LoadOptions,
    run_id: str,
    until: str = STAGES[-1],
) -> list[str]:
    """Run the stages in order through `until`, and return the names of those that ran.

    Publishing runs before replication so that the replica includes the new manifest. Each stage
    records `run_id` in the same commit as its output, so rerunning with that id skips exactly the
    completed stages.
    """
    stages = STAGES[: STAGES.index(until) + 1]
    if "replicate" in stages and not locations.replica:
        raise ConfigurationError("No replica location is configured")
    primary = Warehouse(spark, locations.warehouse)
    export = Warehouse(spark, locations.export)
    stage_runners = {
        "load": lambda metadata: load_dataset(
            feeds, primary, replace(options, notes=metadata)
        ),
        "export": lambda metadata: export_tables(
            primary.snapshot(), export, notes=metadata
        ),
        "publish": lambda metadata: publish_tables(
            export.snapshot(),
            locations.store,
            primary,
            key_prefix=locations.key_prefix,
            notes=metadata,
        ),
        "replicate": lambda metadata: replicate(
            spark, primary.snapshot(), locations.replica, metadata
        ),
    }
    executed_stages = []
    for stage in stages:
        if not executed_stages and _is_stage_complete(spark, locations, run_id, stage):
            log.info("Run %s has already finished stage %s", run_id, stage)
            continue
        stage_runners[stage]({PROGRESS_KEY: {"run_id": run_id, "stage": stage}})
        executed_stages.append(stage)
    return executed_stages


def build_sync_report(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return per-table row counts from the primary, replica, replica manifest and published files."""
    primary = open_dataset(spark, locations.warehouse)
    replica = open_dataset(spark, locations.replica)
    names = list_dataset_tables(primary)
    manifest_df = replica[MANIFEST.name]
    entries_df = manifest_df.selectExpr(
        "table_name", "object_key", "row_count AS manifest_rows"
    )
    return (
        count_table_rows({name: primary[name] for name in names}, "primary_rows")
        .join(
            count_table_rows({name: replica[name] for name in names}, "replica_rows"),
            "table_name",
        )
        .join(entries_df, "table_name", "left")
        .join(
            count_table_rows(read_unverified_tables(manifest_df), "published_rows"),
            "table_name",
            "left",
        )
    )


def _is_stage_complete(
    spark: SparkSession, locations: Locations, run_id: str, stage: str
) -> bool:
    stage_locations = {"export": locations.export, "replicate": locations.replica}
    location = stage_locations.get(stage, locations.warehouse)
    if is_jdbc_url(location):
        return False
    progress = Warehouse(spark, location).snapshot().notes.get(PROGRESS_KEY, {})
    return (
        progress.get("run_id") == run_id
        and progress["stage"] in STAGES[STAGES.index(stage) :]
    )
