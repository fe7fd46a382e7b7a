"""A directory of Parquet tables with atomic multi-table commits.

Spark writes every table to a new directory, and a numbered commit file then lists the directories
that make up each table:

    <root>/_commits/0000000007.json
    <root>/<table>/version=0000000007-<random>/[<Layout directories>/]part-*.zstd.parquet

Readers use the latest commit, so they never see an in-progress or failed write.
Committed files are never modified or deleted, though a `Release` moves them.
A warehouse supports one writer at a time.

A commit that also swaps directories, here or in an object store, is first written as
`<number>.intent` and renamed after the last swap. Any reader or writer that finds a pending intent
rolls it forward.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldhouse.errors import (
    CommitConflictError,
    ConfigurationError,
    MissingTableError,
    UnfinishedCommitError,
)
from fieldhouse.functions.sql import quoted
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.operators.merge_rule import MergeRule
from fieldhouse.session import CODEGEN_METHOD_LIMIT_CONFIG, tuned
from fieldhouse.sources.folders import STAGING, Folder
from fieldhouse.sources.layout import Layout, ScanFilter
from fieldhouse.sources.swaps import Swap, plan_swaps

_COMMITS_DIR = "_commits"
WHOLE_TABLE_PART = "all"
# Seconds a reader waits before rolling an intent forward, since its writer may still be running.
SWAP_TIMEOUT_CONFIG_KEY = "spark.fieldhouse.swapPatience"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and directories, keyed by part name so each can be replaced separately.

    If `merge` holds the fields of a `MergeRule`, the parts are deltas that must be merged on read.
    """

    schema: dict
    parts: dict[str, str]
    partition_column: str | None = None
    buckets: dict[str, int] = field(default_factory=dict)
    merge: dict | None = None


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one commit, keyed by name, with the commit metadata in `notes`."""

    def __init__(
        self,
        warehouse: Warehouse,
        version: int,
        tables: Mapping[str, StoredTable],
        notes: Mapping,
    ) -> None:
        self.warehouse = warehouse
        self.version = version
        self.tables = dict(tables)
        self.notes = dict(notes)

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(
        self, name: str, parts: Iterable[str] | None = None, predicate: str = ""
    ) -> DataFrame:
        """Read a table's current rows, optionally restricted by `parts` and `predicate`."""
        paths = self.folders(name, parts)
        layout = self.layout(name)
        schema = StructType.fromJson(self.tables[name].schema)
        if not paths:
            return create_literal_df(
                self.warehouse.spark, [], schema.toNullable().toDDL()
            )
        columns = [quoted(column) for column in schema.names]
        for column in layout.hash_columns.values():
            schema.add(column, "integer")
        reader = self.warehouse.spark.read.schema(schema)
        if layout.partition_column:
            reader = reader.option("basePath", self.warehouse.root.child(name))
        df = reader.parquet(*paths)
        if len(paths) > 1 and (rule := self.tables[name].merge):
            df = MergeRule(**rule)(df)
        df = df.filter(predicate) if predicate else df
        return (
            df.selectExpr(*columns)
            if layout.partition_column or layout.hash_columns
            else df
        )

    def locate(self, name: str, keys_df: DataFrame) -> ScanFilter:
        """Return a scan filter covering the rows that match `keys_df` on the layout columns."""
        return self.layout(name).locate(self.parts(name), keys_df)

    def near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching `keys_df`, pruning other directories and pages."""
        return self.read(name, *self.locate(name, keys_df))

    def folders(self, name: str, parts: Iterable[str] | None = None) -> list[str]:
        """Return the data directory URIs of a table, or of the given parts."""
        if name not in self.tables:
            raise MissingTableError(f"{self.warehouse.root.uri} holds no table {name}")
        paths = self.parts(name)
        return [
            self.warehouse.root.child(paths[part])
            for part in (paths if parts is None else parts)
        ]

    def parts(self, name: str) -> Mapping[str, str]:
        """Map each part to its path relative to the root. Empty if the table does not exist."""
        return self.tables[name].parts if name in self.tables else {}

    def layout(self, name: str) -> Layout:
        """Return the table's partitioning and bucketing layout, which may be empty."""
        table = self.tables.get(name)
        return Layout(table.partition_column, table.buckets) if table else Layout()


class Transaction(Snapshot):
    """A pending commit. It reads its own writes and can be shared between threads."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.warehouse, base.version + 1, base.tables, base.notes)
        self.swaps: list[Swap] = []
        self._written: list[str] = []
        self._lock = threading.Lock()

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. An empty table keeps its schema."""
        self.register(name, rows.schema, {WHOLE_TABLE_PART: self._write(name, rows)})

    def append(
        self,
        name: str,
        rows: DataFrame,
        part: str | None = None,
        replacing: Iterable[str] = (),
        gathered: bool = False,
    ) -> None:
        """Append rows without rewriting the table, and drop the parts in `replacing`.

        A named part overwrites any part with the same name. For `gathered`, see `Layout.arrange`.
        """
        paths = self.write_split(name, rows, self.layout(name), None, gathered)
        new_parts = {part or path: path for path in paths}
        self.register(
            name, rows.schema, dict.fromkeys(replacing) | new_parts, keep_others=True
        )

    def lay_out(
        self, name: str, rows: DataFrame, layout: Layout, gathered: bool = False
    ) -> None:
        """Overwrite the table with `rows` in a layout later writes reuse; see `Layout.arrange`."""
        paths = self.write_split(name, rows, layout, None, gathered)
        self.register(name, rows.schema, {path: path for path in paths}, layout=layout)

    def write_split(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout,
        override_expr: str | None = None,
        gathered: bool = False,
    ) -> list[str]:
        """Write a layout's directories in a single pass and return their paths for `register`.

        Where the SQL `override_expr` is not null, its result replaces the row's partition values.
        """
        levels = layout.levels(rows.columns)
        if override_expr:
            levels = levels or {"verdict": "'kept'"}
            levels = {
                level: f"coalesce({override_expr}, string({sql}))"
                for level, sql in levels.items()
            }
        rows = layout.arrange(rows, levels, gathered)
        path = self._write(name, rows, *levels, **layout.write_options)
        return self.warehouse.root.glob(
            "/".join([path, *(f"{level}=*" for level in levels)])
        )

    def register(
        self,
        name: str,
        schema: StructType,
        parts: Mapping[str, str | None],
        *,
        layout: Layout | None = None,
        keep_others: bool = False,
    ) -> None:
        """Register written directories as parts of a table. A part with no path is dropped."""
        with self._lock:
            existing_parts = self.parts(name) if keep_others else {}
            layout = self.layout(name) if keep_others else layout or Layout()
            active_parts = {
                part: path for part, path in {**existing_parts, **parts}.items() if path
            }
            self.tables[name] = StoredTable(
                schema.jsonValue(), active_parts, **asdict(layout)
            )

    def merge_on_read(self, name: str, rule: MergeRule) -> None:
        """Set the rule for merging parts on read. Each part must already be merged internally."""
        self.tables[name] = replace(self.tables[name], merge=asdict(rule))

    def clear(self, name: str, ddl: str) -> None:
        """Replace the table with an empty one that has the given schema."""
        self.register(name, StructType.fromDDL(ddl), {})

    def forget(self, name: str) -> None:
        """Drop the table from this and later commits."""
        self.tables.pop(name, None)

    def retire_leftovers(self) -> list[str]:
        """Record and return orphaned directories from crashed attempts at this commit version.

        No commit will ever reference them, so paths in the `abandoned` note are safe to delete.
        """
        attempt_paths = self.warehouse.root.glob(f"*/version={self.version:010d}-*")
        orphans = [path for path in attempt_paths if path not in self._written]
        previous_orphans = filter(
            self.warehouse.root.exists, self.notes.get("abandoned", ())
        )
        self.notes["abandoned"] = [*previous_orphans, *orphans]
        return orphans

    def commit(self) -> None:
        """Apply the `swaps`, then make all writes visible atomically."""
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        payload = json.dumps(
            {"tables": tables, "notes": self.notes, "swaps": self.swaps}
        )
        commit_path, intent_path = (
            f"{_COMMITS_DIR}/{self.version:010d}.{ext}" for ext in ("json", "intent")
        )
        target_path, conflict_path = (
            (intent_path, commit_path) if self.swaps else (commit_path, intent_path)
        )
        if self.warehouse.root.exists(
            conflict_path
        ) or not self.warehouse.root.create_text(target_path, payload):
            self.abandon()
            raise CommitConflictError(
                f"{self.warehouse.root.uri} changed during the transaction"
            )
        if self.swaps:
            self.warehouse.roll_forward(intent_path)

    def abandon(self) -> None:
        """Delete the directories written by this transaction."""
        for path in self._written:
            self.warehouse.root.discard(path)

    def _write(
        self, name: str, rows: DataFrame, *partition_by: str, **options: object
    ) -> str:
        path = f"{self._home(name)}/version={self.version:010d}-{uuid.uuid4().hex[:12]}"
        self._written.append(path)
        writer = rows.write.options(compression="zstd", **options)
        writer.parquet(
            self.warehouse.root.child(path), partitionBy=list(partition_by) or None
        )
        return path

    def _home(self, name: str) -> str:
        return name


class Release(Transaction):
    """A transaction that publishes replaced tables at `<root>/<table>` for any Parquet reader."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base)
        self._staged: dict[str, tuple[str, Collection[str]]] = {}

    def replace(self, name: str, rows: DataFrame) -> None:
        """Stage a full overwrite of the table."""
        super().replace(name, rows)
        self._staged[name] = self.parts(name)[WHOLE_TABLE_PART], ()

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, retained_parts: Collection[str]
    ) -> DataFrame:
        """Stage `rows` partitioned by `column`, replacing all partitions except `retained_parts`.

        Return a DataFrame that reads the staged files.
        """
        root = self.warehouse.root
        staging_path = self._write(name, rows, column)
        new_parts = [
            part for part in root.names(staging_path) if part.startswith(f"{column}=")
        ]
        parts = {
            part: f"{name}/{part}" for part in sorted([*retained_parts, *new_parts])
        }
        self.register(name, rows.schema, parts, layout=Layout(column))
        self._staged[name] = staging_path, retained_parts
        staged_df = rows.sparkSession.read.schema(rows.schema).parquet(
            root.child(staging_path)
        )
        return staged_df.selectExpr(*map(quoted, rows.columns))

    def commit(self) -> None:
        """Commit and move the staged tables to their stable paths."""
        for name, (staging_path, retained_parts) in sorted(self._staged.items()):
            self.swaps += plan_swaps(
                self.warehouse.root, name, staging_path, retained_parts
            )
            if WHOLE_TABLE_PART in self.parts(name):
                self.tables[name] = replace(
                    self.tables[name], parts={WHOLE_TABLE_PART: name}
                )
        super().commit()
        self.abandon()

    def _home(self, name: str) -> str:
        return STAGING


class Warehouse:
    """The tables stored under one root directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        if not location:
            raise ConfigurationError("A warehouse needs a location")
        self.spark = spark
        self.root = Folder(spark, location)

    def snapshot(self, patience: float | None = None) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if there are no commits.

        A commit whose writer crashed mid-swap is rolled forward first. The writer may only be
        slow, so this first waits up to `patience` seconds (by default, from the session config).
        """
        start_time = time.monotonic()
        pattern = f"{_COMMITS_DIR}/*.{{intent,json}}"
        while (latest_path := self.root.last_match(pattern)) and latest_path.endswith(
            ".intent"
        ):
            if patience is None:
                patience = float(self.spark.conf.get(SWAP_TIMEOUT_CONFIG_KEY, "10"))
            if time.monotonic() - start_time < patience:
                time.sleep(0.1)
            else:
                self.roll_forward(latest_path)
        return (
            self._read_commit(latest_path) if latest_path else Snapshot(self, 0, {}, {})
        )

    def roll_forward(self, intent_path: str) -> None:
        """Apply an intent's remaining swaps and finalize it as a commit."""
        try:
            for swap in json.loads(self.root.read_text(intent_path))["swaps"]:
                Swap(*swap).carry_out(self.spark)
            self.root.move(intent_path, intent_path.replace(".intent", ".json"))
        except Exception as error:
            raise UnfinishedCommitError(
                f"{self.root.child(intent_path)} stopped: {error}"
            ) from error

    @contextmanager
    def transaction(
        self, transaction_cls: type[Transaction] = Transaction
    ) -> Iterator[Transaction]:
        """Yield a transaction that commits on exit, or rolls back its writes if the block fails."""
        transaction = transaction_cls(self.snapshot(patience=0))
        try:
            with tuned(self.spark, CODEGEN_METHOD_LIMIT_CONFIG):
                yield transaction
        except BaseException:
            transaction.abandon()
            raise
        transaction.commit()

    def unused_folders(self) -> list[str]:
        """List directories the latest commit does not reference: old versions and failed writes.

        Readers of older snapshots may still need some, so deletion is left to a retention policy.
        """
        referenced = {
            path
            for table in self.snapshot().tables.values()
            for path in table.parts.values()
        }
        ancestors = {
            str(parent) for path in referenced for parent in PurePosixPath(path).parents
        }

        def find_unreferenced(pattern: str) -> Iterator[str]:
            for path in self.root.glob(pattern):
                if path in ancestors:
                    yield from find_unreferenced(f"{path}/*=*")
                elif path not in referenced:
                    yield self.root.child(path)

        return list(find_unreferenced("*/version=*"))

    def _read_commit(self, path: str) -> Snapshot:
        commit = json.loads(self.root.read_text(path))
        tables = {
            name: StoredTable(**entry) for name, entry in commit["tables"].items()
        }
        version = int(path.removeprefix(f"{_COMMITS_DIR}/").removesuffix(".json"))
        return Snapshot(self, version, tables, commit["notes"])
