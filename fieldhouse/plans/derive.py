"""Derive tables from the feeds: parse, shred, validate, resolve conflicts and assign ids."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, count, expr, struct

from fieldhouse.functions.dates import utc_now
from fieldhouse.functions.sql import quoted
from fieldhouse.model.spec import SURROGATE_ID, Table
from fieldhouse.operators.conflicts import (
    resolve_conflicts,
    resolve_conflicts_with_counts,
)
from fieldhouse.operators.conform import IS_INVALID, IS_VALID, cast_and_validate
from fieldhouse.operators.integrity import MissingParents, missing_parents
from fieldhouse.operators.joins import BROADCAST_IDS, lookup
from fieldhouse.operators.sequence import with_running_totals
from fieldhouse.session import (
    concurrent_jobs,
    materialize,
    tuned,
    materialize_to_files,
    written_for_a_while,
)
from fieldhouse.shredding import SHREDDERS
from fieldhouse.shredding.documents import (
    LINEAGE_COLUMNS,
    LOAD_ORDER_COLUMNS,
    Section,
    parse_documents,
)
from fieldhouse.sources.feeds import PRICING_FEED, Feeds

# A document has fewer row positions than bytes, apart from a few fixed ones such as stat periods.
_FIXED_POSITIONS = 16
# Two parses that each skip most of a document are cheaper than materializing the parsed documents.
_MIN_READERS_TO_SHARE = 3
# Target number of shredded rows per task, since each task sorts all rows from its documents.
TASK_ROWS = 250_000
# More tasks would make the repartition's shuffle blocks too small. Past this cap, tasks spill.
_MAX_TASKS = 20_000


class Derivation:
    """Pipeline stages that derive the given tables from the feeds, parsing each document once.

    Player facts are tagged with `season`, which defaults to the current year; league facts take
    their season from their documents.
    """

    def __init__(
        self,
        feeds: Feeds,
        tables: Sequence[Table],
        season: int | None = None,
        extra_sections: Mapping[str, Sequence[Section]] | None = None,
    ) -> None:
        self.tables = tuple(tables)
        self.season = utc_now().year if season is None else season
        self._feeds = feeds
        self._results: dict[object, object] = {}
        self._locks: dict[object, threading.Lock] = {}

        sections_by_feed: dict[str, list[Section]] = {}
        for shredder in map(SHREDDERS.get, tables):
            sections_by_feed.setdefault(shredder.feed, []).extend(shredder.sections)
        self._sections = {
            feed: [*sections, *(extra_sections or {}).get(feed, ())]
            for feed, sections in sections_by_feed.items()
            if sections
        }
        self.documents = {
            feed: parse_documents(feeds[feed], *sections)
            for feed, sections in self._sections.items()
        }

    @contextmanager
    def parsed_once(self, with_ids: Sequence[Table] = ()) -> Iterator[Derivation]:
        """Stage parsed documents as Parquet within the context so each job reads only its columns.

        Id offsets for the tables in `with_ids` are computed along with the documents.
        """
        lazy_documents = self.documents
        spark = self._feeds[SHREDDERS[self.tables[0]].feed].sparkSession
        feeds_with_ids = {
            SHREDDERS[table].feed for table in with_ids if table.surrogate_id
        }
        with tuned(spark), ExitStack() as stack:

            def stage_documents(feed: str) -> DataFrame:
                documents_df = self.in_portions(feed, numbered=feed in feeds_with_ids)
                return stack.enter_context(written_for_a_while(documents_df))

            with concurrent_jobs(spark) as submit:
                for feed in feeds_with_ids:
                    submit(self._once, feed, self._first_ids)
                futures = {
                    feed: submit(stage_documents, feed) for feed in lazy_documents
                }
                self.offered_columns()
            self.documents = {feed: future.result() for feed, future in futures.items()}
            try:
                yield self
            finally:
                self.documents = lazy_documents

    def in_portions(self, feed: str, *, numbered: bool = False) -> DataFrame:
        """Return a feed's parsed documents, partitioned to yield about `TASK_ROWS` rows per task.

        An input split of highly compressed documents can hold many millions of rows. A feed whose
        splits are small enough is not shuffled. If `numbered` is set, a large feed is joined to its
        id offsets once here, which avoids another shuffle for each table.
        """
        estimated_rows = max(
            self.expected_rows(t) for t in self.tables if SHREDDERS[t].feed == feed
        )
        num_tasks = min(estimated_rows // TASK_ROWS, _MAX_TASKS)
        deliveries_df = self._feeds[feed]
        if num_tasks < 2:
            return self.documents[feed]
        num_splits = deliveries_df.rdd.getNumPartitions()
        numbered = numbered and self._has_unique_ids(feed)
        needs_shuffle = 2 * num_tasks >= 3 * num_splits or (
            numbered and self._size(feed) > BROADCAST_IDS
        )
        num_tasks = max(num_tasks, num_splits)
        if needs_shuffle:
            deliveries_df = deliveries_df.repartition(num_tasks, "delivery_id")
        if numbered:
            offsets_df = self._once(feed, self._first_ids)
            copartitioned_df = offsets_df.repartition(num_tasks, "delivery_id").hint(
                "shuffle_hash"
            )
            deliveries_df = deliveries_df.join(
                copartitioned_df if needs_shuffle else broadcast(offsets_df),
                "delivery_id",
            )
        return parse_documents(deliveries_df, *self._sections[feed])

    def use_ids(self, parent: Table, rows: DataFrame) -> None:
        """Use `rows` instead of the feed to look up the surrogate ids of `parent`."""
        self._results[parent] = rows.select(*parent.key, SURROGATE_ID)

    def materialize_documents(self, feed: str) -> None:
        """Materialize a feed's parsed documents for results that outlive `parsed_once`."""
        self.documents[feed] = materialize(self.documents[feed])

    def shredded(self, table: Table) -> DataFrame:
        """Extract the table's raw rows from the documents."""
        return SHREDDERS[table].offer(self._deliveries(table), self.season)

    def references(self, table: Table) -> DataFrame:
        """Return a cheap-to-read DataFrame with all incoming values of the table's foreign keys."""
        if table.surrogate_links and len(table.foreign_keys) == 1:
            [fk] = table.foreign_keys
            ids_df = self._once(fk.parent, self._ids_by_key)
            return ids_df.withColumnRenamed(SURROGATE_ID, fk.column)
        return self.named_ids(table)

    def missing_parents(
        self, table: Table, parents: Mapping[str, DataFrame]
    ) -> MissingParents:
        """Find `references` missing from the final `parents`, cached across tables that share them."""
        shredder = SHREDDERS[table]
        foreign_keys = frozenset((fk.column, fk.parent) for fk in table.foreign_keys)
        cache_key = (shredder.feed, shredder.references or table, foreign_keys)
        return self._once(
            cache_key, lambda _: missing_parents(self.references(table), table, parents)
        )

    def named_ids(self, table: Table) -> DataFrame:
        """Return the foreign key and bucket key values in the deliveries, including duplicates."""
        extract_keys = SHREDDERS[table].references
        return (
            extract_keys(self._deliveries(table))
            if extract_keys
            else self.offered(table)
        )

    def offered_columns(self) -> dict[str, list[str]]:
        """Return the columns that each table's shredder populates, without reading any data."""

        def resolve_columns(_: str) -> dict[str, list[str]]:
            columns = {
                table.name: self.shredded(table).columns for table in self.tables
            }
            return {
                name: [c for c in cols if c not in LINEAGE_COLUMNS]
                for name, cols in columns.items()
            }

        return self._once("columns", resolve_columns)

    def offered(self, table: Table) -> DataFrame:
        """Return the incoming rows before validation.

        A parent's surrogate id is looked up by its natural key; rows with no match in that lookup
        are dropped.
        """
        return self._with_parent_ids(self.shredded(table), table)

    def checked(self, table: Table) -> DataFrame:
        """Return the incoming rows cast to their declared types, with lineage and `violations`."""
        return cast_and_validate(self.offered(table), table, carry=LINEAGE_COLUMNS)

    def resolved(self, table: Table) -> DataFrame:
        """Return the valid rows deduplicated by key, plus all invalid rows."""
        return resolve_conflicts(
            self.checked(table), table, LOAD_ORDER_COLUMNS, exempt=IS_INVALID
        )

    def tallied(self, table: Table, offered: Observation) -> DataFrame:
        """Like `resolved`, with ids and superseded row counts; `offered` observes the input count."""
        df = self.contenders(table, offered)
        return resolve_conflicts_with_counts(
            df, table, get_load_order_columns(table), exempt=IS_INVALID
        )

    def contenders(self, table: Table, offered: Observation | None = None) -> DataFrame:
        """Like `checked`, with ids and with lineage limited to `delivery_id` and load order columns."""
        df = self._numbered(table) if table.surrogate_id else self.shredded(table)
        passthrough_columns = list(
            dict.fromkeys([*get_load_order_columns(table), "delivery_id"])
        )
        df = self._with_parent_ids(
            df.drop(*set(LINEAGE_COLUMNS).difference(passthrough_columns)), table
        )
        validated_df = cast_and_validate(df, table, passthrough_columns)
        return (
            validated_df.observe(offered, count("*").alias("rows"))
            if offered
            else validated_df
        )

    def numbers_each_row_once(self, table: Table) -> bool:
        """Return False if a null or duplicate `delivery_id` would make the id join drop or add rows."""
        return not table.surrogate_id or self._has_unique_ids(SHREDDERS[table].feed)

    def expected_rows(self, table: Table) -> int:
        """Estimate the table's row count from the number of deliveries in its feed."""
        shredder = SHREDDERS[table]
        return self._size(shredder.feed) * shredder.fan_out

    def kept(self, table: Table, *, with_id: bool = False) -> DataFrame:
        """Return the table's valid, deduplicated rows before foreign keys are enforced."""
        df = self.resolved(table).filter(IS_VALID)
        columns = table.columns
        if with_id and table.surrogate_id:
            df = self.with_ids(df, table)
            columns = [SURROGATE_ID, *columns]
        return df.selectExpr(*map(quoted, columns))

    def with_ids(self, rows: DataFrame, table: Table) -> DataFrame:
        """Add surrogate ids that increase with load order and are deterministic for a given feed.

        Each delivery reserves an id range covering its maximum possible row count, indexed by row
        position. Only a narrow projection of the deliveries is sorted, once per feed.
        """
        if not table.surrogate_id:
            return rows
        offsets_df = self._once(SHREDDERS[table].feed, self._first_ids)
        joined_df = lookup(rows, offsets_df, "delivery_id")
        return joined_df.withColumn(SURROGATE_ID, expr("_first_id + place")).drop(
            "_first_id"
        )

    def _size(self, feed: str) -> int:
        return self._once((feed, "size"), lambda _: self._feeds[feed].count())

    def _has_unique_ids(self, feed: str) -> bool:
        def check_unique(_: object) -> bool:
            counts_df = self._once(feed, self._first_ids).groupBy("delivery_id").count()
            return not counts_df.filter("count > 1 OR delivery_id IS NULL").count()

        return self._once((feed, "unique"), check_unique)

    def _deliveries(self, table: Table) -> DataFrame:
        shredder = SHREDDERS[table]
        if shredder.sections:
            return self.documents[shredder.feed].filter("readable")
        return self._feeds[shredder.feed]

    def _numbered(self, table: Table) -> DataFrame:
        """Return `shredded` rows with the same ids as `with_ids`, joining offsets before shredding.

        Shredders pass `delivery_id` through unchanged, so the id offset is packed into it as a struct.
        """
        shredder = SHREDDERS[table]
        deliveries_df = self._deliveries(table)
        if "_first_id" not in deliveries_df.columns:
            offsets_df = self._once(shredder.feed, self._first_ids)
            deliveries_df = lookup(deliveries_df, offsets_df, "delivery_id")
        packed_df = deliveries_df.withColumn(
            "delivery_id", struct("delivery_id", "_first_id")
        )
        return shredder.offer(packed_df, self.season).withColumns(
            {
                SURROGATE_ID: expr("delivery_id._first_id + place"),
                "delivery_id": expr("delivery_id.delivery_id"),
            }
        )

    def _with_parent_ids(self, rows: DataFrame, table: Table) -> DataFrame:
        for fk in table.surrogate_links:
            ids_df = self._once(fk.parent, self._ids_by_key)
            rows = lookup(
                rows, ids_df.withColumnRenamed(SURROGATE_ID, fk.column), fk.parent.key
            )
        return rows

    def _first_ids(self, feed: str) -> DataFrame:
        order_by = ["file_name", "delivery_id"]
        byte_length = f"coalesce(octet_length({'csv_text' if feed == PRICING_FEED else 'doc'}), 0)"
        id_counts_df = self._feeds[feed].selectExpr(
            *order_by, f"{byte_length} + {_FIXED_POSITIONS}L AS ids"
        )
        totals_df = with_running_totals(
            id_counts_df.hint("rebalance"), [], order_by, {"through": "ids"}
        )
        return materialize_to_files(
            totals_df.selectExpr("delivery_id", "through - ids + 1 AS _first_id")
        )

    def _ids_by_key(self, table: Table) -> DataFrame:
        return materialize(
            self.kept(table, with_id=True).select(*table.key, SURROGATE_ID)
        )

    def _once[T](self, cache_key: object, compute: Callable[..., T]) -> T:
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._results:
                self._results[cache_key] = compute(cache_key)
            return self._results[cache_key]


def get_load_order_columns(table: Table) -> tuple[str, ...]:
    """Return the load order columns. A surrogate id alone suffices and keeps shuffled rows narrow."""
    return (SURROGATE_ID,) if table.surrogate_id else LOAD_ORDER_COLUMNS


def derive_tables(
    feeds: Feeds,
    tables: Sequence[Table],
    season: int,
    *,
    with_ids: Sequence[Table] = (),
) -> dict[str, DataFrame]:
    """Derive the given tables from the feeds and return them by name, without storing them.

    Orphan rows are retained. Only the tables in `with_ids` get surrogate ids.
    """
    derivation = Derivation(feeds, tables, season)
    reader_counts = Counter(SHREDDERS[table].feed for table in tables)

    def derive_from_feed(feed: str) -> dict[str, DataFrame]:
        if feed in derivation.documents:
            derivation.documents[feed] = derivation.in_portions(feed)
        if reader_counts[feed] >= _MIN_READERS_TO_SHARE:
            derivation.materialize_documents(feed)
        return {
            table.name: derivation.kept(table, with_id=table in with_ids)
            for table in tables
            if SHREDDERS[table].feed == feed
        }

    with concurrent_jobs(feeds[next(iter(reader_counts))].sparkSession) as submit:
        futures = [submit(derive_from_feed, feed) for feed in reader_counts]
    derived_dfs = {
        name: df for future in futures for name, df in future.result().items()
    }
    return {table.name: derived_dfs[table.name] for table in tables}
