"""Command-line interface. Exits with status 1 if a command or any of its checks fails."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.audits import health
from fieldhouse.errors import ConfigurationError, FieldhouseError, VerificationError
from fieldhouse.functions.dates import utc_now
from fieldhouse.model import tables
from fieldhouse.model.spec import Table
from fieldhouse.operators.nesting import Selection
from fieldhouse.plans import incremental, manifest, sync
from fieldhouse.plans.catch_up import merge_deliveries
from fieldhouse.plans.changes import compact_tables
from fieldhouse.plans.delete import delete_rows
from fieldhouse.plans.export import export_tables
from fieldhouse.plans.load import LoadOptions, load_dataset, load_tables, reset_tables
from fieldhouse.plans.publish import publish_tables
from fieldhouse.plans.replicate import replicate
from fieldhouse.plans.restore import import_published
from fieldhouse.plans.resync import resync_replica
from fieldhouse.queries import auditing, identities, reporting
from fieldhouse.queries.inputs import get_latest_season
from fieldhouse.reports import leaders, lookups
from fieldhouse.session import create_session, materialize
from fieldhouse.sources import feeds
from fieldhouse.sources.copies import Tables, open_dataset
from fieldhouse.sources.landing import landing_feeds
from fieldhouse.sources.warehouse import Warehouse
from fieldhouse.streaming import batting, matchups, monitor, rosters

log = logging.getLogger("fieldhouse")

Args = argparse.Namespace

_MAX_DISPLAY_ROWS = 100
_REPORTS = {
    name: function
    for module in (reporting, auditing, identities)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_MERGE_STRATEGIES = {
    "insert": incremental.insert_new_rows,
    "upsert": incremental.upsert_rows,
    "season": incremental.refresh_season,
}
_LEADERBOARD_REPORTS = {
    leaders.top_home_run_hitters: (tables.PLAYERS, tables.BATTING),
    leaders.top_strikeout_pitchers: (tables.PLAYERS, tables.PITCHING),
    leaders.top_teams: (tables.TEAMS,),
}


def _load(spark: SparkSession, args: Args) -> None:
    """Rebuild all or selected tables from the feeds."""
    warehouse = Warehouse(spark, args.warehouse)
    options = _build_load_options(spark, args)
    if args.tables:
        selected_tables = _get_table_definitions(args.tables)
        load_tables(_open_feeds(spark, args), warehouse, selected_tables, options)
    else:
        loaded_tables = load_dataset(_open_feeds(spark, args), warehouse, options)
        _show(loaded_tables[tables.LOAD_REPORT].orderBy("table_name"))


def _reset(spark: SparkSession, args: Args) -> None:
    """Reset all tables to empty tables with their schemas. Previous versions remain on disk."""
    with Warehouse(spark, args.warehouse).transaction() as transaction:
        reset_tables(transaction)


def _merge(spark: SparkSession, args: Args) -> None:
    """Merge into one table by inserting new rows, upserting or overwriting a season."""
    table = tables.TABLES_BY_NAME[args.table]
    options = _build_load_options(spark, args)
    _MERGE_STRATEGIES[args.mode](
        _open_feeds(spark, args), Warehouse(spark, args.warehouse), table, options
    )


def _catch_up(spark: SparkSession, args: Args) -> None:
    """Merge new feed deliveries into all tables, preserving existing ids and references."""
    warehouse = Warehouse(spark, args.warehouse)
    options = _build_load_options(spark, args)
    _show(
        merge_deliveries(_open_feeds(spark, args), warehouse, options).orderBy(
            "table_name"
        )
    )


def _delete(spark: SparkSession, args: Args) -> None:
    """Delete players, matchups, leagues and teams, cascading to dependent rows."""
    _show(
        delete_rows(Warehouse(spark, args.warehouse), spark.read.parquet(args.requests))
    )


def _compact(spark: SparkSession, args: Args) -> None:
    """Rebucket tables for their current size and compact the files added by inserts."""
    warehouse = Warehouse(spark, args.warehouse)
    existing_tables = [
        name for name in warehouse.snapshot() if name in tables.TABLES_BY_NAME
    ]
    compact_tables(warehouse, _get_table_definitions(args.tables or existing_tables))


def _lookup(spark: SparkSession, args: Args) -> None:
    """Show the roster slots of one player or team without a full table scan."""
    requested_kinds = [
        kind for kind in lookups.ID_COLUMN_BY_KIND if getattr(args, kind) is not None
    ]
    if len(requested_kinds) != 1:
        raise ConfigurationError("Give either --player or --team")
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    entity_id = getattr(args, requested_kinds[0])
    _write_or_show(
        lookups.lookup_roster_slots(
            snapshot, requested_kinds[0], entity_id, args.season
        ),
        args.output,
    )


def _export(spark: SparkSession, args: Args) -> None:
    """Export the tables of a warehouse or database as typed Parquet."""
    source = open_dataset(spark, args.source)
    export_warehouse = Warehouse(spark, args.export)
    export_tables(
        source, export_warehouse, _get_table_names(args), by_season=args.by_season
    )


def _publish(spark: SparkSession, args: Args) -> None:
    """Copy an export to the object store and record it in the manifest."""
    export_snapshot = Warehouse(spark, args.export).snapshot()
    warehouse = Warehouse(spark, args.warehouse)
    publish_tables(
        export_snapshot,
        args.store,
        warehouse,
        _get_table_names(args),
        args.key_prefix,
        resend=args.resend,
    )
    _show(manifest.list_artifacts(warehouse.snapshot()[tables.MANIFEST.name]))


def _export_and_publish(spark: SparkSession, args: Args) -> None:
    """Refresh the published files from the stored tables, without a reload."""
    locations = sync.Locations(
        args.warehouse, args.export, args.store, key_prefix=args.key_prefix
    )
    sync.export_and_publish(
        spark, open_dataset(spark, args.warehouse), locations, _get_table_names(args)
    )


def _publish_seasons(spark: SparkSession, args: Args) -> None:
    """Export and publish tables partitioned by season, uploading only changed partitions."""
    locations = sync.Locations(
        args.warehouse, args.export, args.store, key_prefix=args.key_prefix
    )
    source = open_dataset(spark, args.source or args.warehouse)
    changes_df = sync.publish_seasons(
        spark, source, locations, args.tables, args.resend
    )
    _show(changes_df.orderBy("table_name", "season_id"))


def _import_published(spark: SparkSession, args: Args) -> None:
    """Rebuild all tables of a warehouse from a manifest and its verified published files."""
    import_published(
        open_dataset(spark, args.source), Warehouse(spark, args.warehouse), args.store
    )


def _resync(spark: SparkSession, args: Args) -> None:
    """Diff the warehouse against a replica directory and apply only the differences."""
    _show(
        resync_replica(
            spark, open_dataset(spark, args.warehouse), args.replica, args.tables
        )
    )


def _replicate(spark: SparkSession, args: Args) -> None:
    """Overwrite the replica with the warehouse's tables and manifest."""
    replicate(spark, open_dataset(spark, args.warehouse), args.replica)


def _load_and_sync(spark: SparkSession, args: Args) -> None:
    """Load, export, publish and replicate."""
    run_id = args.run_id or uuid.uuid4().hex[:12]
    log.info("If this run stops, resume it with --run-id %s", run_id)
    locations = sync.Locations(
        args.warehouse, args.export, args.store, args.replica, args.key_prefix
    )
    options = _build_load_options(spark, args)
    sync.load_and_sync(
        spark, _open_feeds(spark, args), locations, options, run_id, args.until
    )


def _verify(spark: SparkSession, args: Args) -> None:
    """Show table row counts and top-five leaderboards for the warehouse and its replica."""
    locations = {"primary": args.warehouse, "replica": args.replica}
    counts_df = health.verify_copies(spark, locations)
    _show(counts_df.orderBy("copy_name", "table_name"))
    status_by_copy = dict(counts_df.select("copy_name", "copy_ok").distinct().collect())
    for name in filter(status_by_copy.get, locations):
        print(f"Top five in the {name}")
        _show_leaderboards(open_dataset(spark, locations[name]))
    if failed_copies := [name for name, ok in status_by_copy.items() if not ok]:
        raise VerificationError(
            f"No rows can be read from the {' or the '.join(failed_copies)}"
        )


def _verify_artifacts(spark: SparkSession, args: Args) -> None:
    """Verify published files against a warehouse manifest or an upload log."""
    if args.warehouse and args.tables:
        results_df = manifest.verify_published_tables(
            open_dataset(spark, args.warehouse), args.tables
        )
    elif args.warehouse:
        results_df = manifest.verify_files(
            open_dataset(spark, args.warehouse)[tables.MANIFEST_FILES]
        )
    elif args.upload_log and args.objects:
        manifest_df = manifest.build_current_manifest(
            spark.read.parquet(args.upload_log)
        )
        results_df = manifest.verify_objects(
            manifest_df, spark.read.parquet(args.objects)
        )
        if args.tables:
            expected_tables = manifest.build_expected_tables(manifest_df, args.tables)
            results_df = manifest.verify_tables(
                manifest_df, results_df, expected_tables
            )
    else:
        raise ConfigurationError("Give --warehouse, or --upload-log with --objects")
    results_df = materialize(results_df)
    log.info("Objects by status: %s", manifest.count_by_status(results_df))
    _require_checks_passed(results_df)


def _read_published(spark: SparkSession, args: Args) -> None:
    """Look up a table in the manifest, then verify and read its published files."""
    dataset = open_dataset(spark, args.source)
    _write_or_show(
        manifest.read_published_table(dataset, args.table, args.columns, args.limit),
        args.output,
    )


def _smoke(spark: SparkSession, args: Args) -> None:
    """Run a strict, read-only completeness check on a deployed dataset."""
    _require_checks_passed(
        materialize(health.smoke_check(spark, open_dataset(spark, args.source)))
    )


def _follow(spark: SparkSession, args: Args) -> None:
    """Stream new files from the feed directories into the live tables."""
    warehouse = Warehouse(spark, args.warehouse)

    def read_stream(feed_name: str) -> DataFrame:
        return feeds.stream_feed(spark, args.feeds, feed_name, args.files_per_batch)

    if args.stream == "batting":
        season = args.season or utc_now().year
        query = batting.start_batting_stream(
            read_stream(feeds.PLAYER_FEED), warehouse, season, args.every
        )
    elif args.stream == "rosters":
        query = rosters.start_roster_stream(
            read_stream(feeds.ROSTER_FEED), warehouse, args.every
        )
    elif args.stream == "matchups":
        query = matchups.start_matchup_stream(
            read_stream(feeds.SCHEDULE_FEED), warehouse, args.every
        )
    else:
        streams = {name: read_stream(name) for name in monitor.MONITORED_FEEDS}
        query = monitor.start_delivery_stream(streams, warehouse, args.every)
    query.awaitTermination()


def _report(spark: SparkSession, args: Args) -> None:
    """Run a report, audit or forecast by name."""
    report = _REPORTS[args.name]
    report_params = inspect.signature(report).parameters
    cli_options = {name: getattr(args, name) for name in ("season", "league", "limit")}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported_options := options.keys() - report_params.keys():
        raise ConfigurationError(
            f"{args.name} takes no --{' or --'.join(sorted(unsupported_options))}"
        )
    if "season" in report_params:
        options["season"] = _resolve_report_season(spark, args)
    _write_or_show(report(spark, args.source, **options), args.output)


def _nested(spark: SparkSession, args: Args) -> None:
    """Run a nested query across foreign key relationships."""
    selection = Selection.from_dict(args.selection, tables.TABLES_BY_NAME)
    season = _resolve_report_season(spark, args)
    result_df = reporting.nested_relationship_query(
        spark, args.source, selection, season
    )
    _write_or_show(result_df, args.output)


def _unused(spark: SparkSession, args: Args) -> None:
    """List directories left by old versions and aborted writes, for retention cleanup."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


_OPTIONS = {
    "feeds": {"help": "folder with the Parquet feeds"},
    "landing": {"help": "folder with plain JSON and CSV files, instead of --feeds"},
    "priced-league": {
        "type": int,
        "help": "league of landed price files outside league folders",
    },
    "warehouse": {"help": "folder of the stored tables and the manifest"},
    "source": {
        "help": "warehouse folder or JDBC URL; reports also take a folder of feeds"
    },
    "export": {"help": "folder of the typed Parquet export"},
    "store": {"help": "object store folder, such as s3a://bucket/path"},
    "replica": {"help": "warehouse folder or JDBC URL of the replica"},
    "key-prefix": {"default": "", "help": "put in front of every object key"},
    "by-season": {
        "action": "store_true",
        "help": "a folder per season; unchanged ones stay",
    },
    "resend": {
        "action": "store_true",
        "help": "send unchanged seasons too, to repair the store",
    },
    "season": {
        "type": int,
        "help": "default: this year; for reports, the latest stored",
    },
    "league": {"type": int, "help": "report on this league only"},
    "player": {"type": int, "help": "id of the player to look up"},
    "team": {"type": int, "help": "id of the team to look up"},
    "columns": {"nargs": "+", "metavar": "COLUMN", "help": "default: all columns"},
    "limit": {"type": int, "help": "at most so many rows"},
    "strict": {
        "action": "store_true",
        "help": "fail on any unreadable document or bad row",
    },
    "gate": {
        "help": "abort unless the tables of this warehouse or database fit the feeds"
    },
    "tables": {"nargs": "+", "metavar": "TABLE", "help": "default: all data tables"},
    "table": {"choices": list(tables.TABLES_BY_NAME)},
    "mode": {"choices": list(_MERGE_STRATEGIES)},
    "requests": {"help": "Parquet with player_id, matchup_id, league_id and team_id"},
    "run-id": {"help": "id of a stopped run, to skip the stages that it finished"},
    "until": {
        "choices": sync.STAGES,
        "default": sync.STAGES[-1],
        "help": "last stage to run",
    },
    "upload-log": {"help": "Parquet log of uploads"},
    "objects": {"help": "Parquet listing of a bucket, with object_key and content"},
    "stream": {"choices": ["batting", "rosters", "matchups", "deliveries"]},
    "every": {
        "help": "keep running at an interval such as '1 minute'; default: stop when done"
    },
    "files-per-batch": {"type": int, "help": "most files per batch and feed"},
    "name": {
        "choices": sorted(_REPORTS),
        "metavar": "NAME",
        "help": "one of those listed below",
    },
    "selection": {"type": json.loads, "help": "JSON with the fields of a Selection"},
    "output": {
        "help": "write the whole result to this new folder instead of showing its start"
    },
}
_INPUT_OPTIONS = "feeds landing priced-league season"
# Maps each command handler to its (required, optional) option names.
_COMMANDS: dict[Callable[[SparkSession, Args], None], tuple[str, str]] = {
    _load: ("warehouse", f"{_INPUT_OPTIONS} strict gate tables"),
    _reset: ("warehouse", ""),
    _merge: ("warehouse table mode", f"{_INPUT_OPTIONS} strict gate"),
    _catch_up: ("warehouse", f"{_INPUT_OPTIONS} strict gate"),
    _delete: ("warehouse requests", ""),
    _compact: ("warehouse", "tables"),
    _lookup: ("warehouse", "player team season output"),
    _export: ("source export", "tables by-season"),
    _publish: ("export store warehouse", "key-prefix tables resend"),
    _export_and_publish: ("warehouse export store", "key-prefix tables"),
    _publish_seasons: ("warehouse export store", "source key-prefix tables resend"),
    _import_published: ("source warehouse", "store"),
    _replicate: ("warehouse replica", ""),
    _resync: ("warehouse replica", "tables"),
    _load_and_sync: (
        "warehouse export store",
        f"replica {_INPUT_OPTIONS} strict gate key-prefix run-id until",
    ),
    _verify: ("warehouse", "replica"),
    _verify_artifacts: ("", "warehouse upload-log objects tables"),
    _read_published: ("source table", "columns limit output"),
    _smoke: ("source", ""),
    _follow: ("stream feeds warehouse", "season every files-per-batch"),
    _report: ("name source", "season league limit output"),
    _nested: ("selection source", "season output"),
    _unused: ("warehouse", ""),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(spark or create_session(), args)
    except FieldhouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    reports_help = "\n".join(
        f"{name}\n    {report.__doc__}" for name, report in _REPORTS.items()
    )
    for handler, (required, optional) in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=reports_help if handler is _report else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _open_feeds(spark: SparkSession, args: Args) -> feeds.Feeds:
    if bool(args.feeds) == bool(args.landing):
        raise ConfigurationError("Give either --feeds or --landing")
    if args.landing:
        return landing_feeds(spark, args.landing, args.priced_league)
    return feeds.FeedFolder(spark, args.feeds)


def _build_load_options(spark: SparkSession, args: Args) -> LoadOptions:
    target_dataset = open_dataset(spark, args.gate) if args.gate else {}
    table_names = tables.TABLES_BY_NAME if args.gate else ()
    target_schemas = {
        name: target_dataset[name].columns if name in target_dataset else []
        for name in table_names
    }
    return LoadOptions(
        args.season or utc_now().year, strict=args.strict, targets=target_schemas
    )


def _resolve_report_season(spark: SparkSession, args: Args) -> int:
    return args.season or get_latest_season(spark, args.source, default=utc_now().year)


def _get_table_names(args: Args) -> Sequence[str]:
    return args.tables or list(tables.TABLES_BY_NAME)


def _get_table_definitions(table_names: Sequence[str]) -> list[Table]:
    if unknown_tables := set(table_names) - set(tables.TABLES_BY_NAME):
        raise ConfigurationError(
            f"There is no table {', '.join(sorted(unknown_tables))}"
        )
    return [table for table in tables.DATA_TABLES if table.name in table_names]


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path, compression="zstd")
    else:
        _show(df)


def _show_leaderboards(dataset: Tables) -> None:
    for report, required_tables in _LEADERBOARD_REPORTS.items():
        if all(table.name in dataset for table in required_tables):
            _show(report(*(dataset[table.name] for table in required_tables)))


def _require_checks_passed(checks_df: DataFrame) -> None:
    failed_df = checks_df.filter("NOT ok")
    if failure_count := failed_df.count():
        _show(failed_df)
        raise VerificationError(f"{failure_count} of {checks_df.count()} checks failed")
    log.info("All %d checks passed", checks_df.count())
