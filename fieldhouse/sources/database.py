"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

import heapq
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import cached_property, partial
from itertools import combinations, pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fieldhouse.errors import ConfigurationError, MissingTableError
from fieldhouse.functions.numbers import finite_or_null
from fieldhouse.functions.sql import quoted
from fieldhouse.model.spec import Field, ForeignKey, OnDelete, Table
from fieldhouse.operators.export_types import serialize_nested_columns
from fieldhouse.session import concurrent_jobs, materialize
from fieldhouse.sources.database_ddl import REPLACE_FUNCTION_DDL, Dialect, identifier

log = logging.getLogger(__name__)

JDBC_CONFIG_PREFIX = "spark.fieldhouse.jdbc"
DEFAULT_BATCH_SIZE = 100
_MAX_WRITE_ATTEMPTS = 3
_MAX_CONCURRENT_TABLES = 3
_STAGING_SUFFIX = " (staged)"
# Derby SQLSTATE codes for a duplicate function name and an unsupported ON DELETE rule.
_ALREADY_EXISTS = "X0Y68"
_INEXPRESSIBLE_KEY = "42915"

Verifier = Callable[[str, DataFrame, DataFrame], None]

# Type names from java.sql.JDBCType. Columns of any other type are read as strings.
_INTEGER_TYPES = frozenset("TINYINT SMALLINT INTEGER BIGINT".split())
_KNOWN_TYPES = _INTEGER_TYPES | frozenset(
    """BIT BOOLEAN REAL FLOAT DOUBLE NUMERIC DECIMAL CHAR VARCHAR LONGVARCHAR NCHAR NVARCHAR CLOB
    BINARY VARBINARY LONGVARBINARY BLOB DATE TIMESTAMP ARRAY""".split()
)
# Spark also supports these types and can read them as strings via customSchema, without a cast.
_TEXTUAL_TYPES = frozenset("TIME NCLOB LONGNVARCHAR SQLXML ROWID".split())


class Database(Mapping[str, DataFrame]):
    """Mapping of case-sensitive table names in the connection's default schema to DataFrames.

    Set `spark.fieldhouse.jdbc.user` and `.password` to keep credentials out of the URL.
    `.connections` limits the number of concurrent tasks per table.
    """

    def __init__(
        self, spark: SparkSession, url: str, connections: int | None = None
    ) -> None:
        self.spark = spark
        self.dialect = Dialect(spark, url)
        self._url = url
        self._properties = {
            name: value
            for name in ("user", "password")
            if (value := spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{name}", None))
        }
        self._connections = connections or int(
            spark.conf.get(f"{JDBC_CONFIG_PREFIX}.connections", "8")
        )

    def __iter__(self) -> Iterator[str]:
        return (
            name for name in self._table_names() if not name.endswith(_STAGING_SUFFIX)
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __contains__(self, name: object) -> bool:
        return name in self._table_names(str(name))

    def __getitem__(self, name: str) -> DataFrame:
        """Read a full table using the schema from the database catalog."""
        column_types = self._column_types(name)
        string_type = self.dialect.type_name("string")
        readable_types = _KNOWN_TYPES | _TEXTUAL_TYPES
        select_list = ", ".join(
            (
                column
                if jdbc_type in readable_types
                else f"CAST({column} AS {string_type}) AS {column}"
            )
            for column, jdbc_type in zip(
                map(identifier, column_types), column_types.values(), strict=True
            )
        )
        string_fields = (
            f"{quoted(col)} string"
            for col, jdbc_type in column_types.items()
            if jdbc_type in _TEXTUAL_TYPES
        )
        options = {
            "customSchema": ", ".join(string_fields),
            "preferTimestampNTZ": "true",
        }
        partition_column = next(
            (
                col
                for col, jdbc_type in column_types.items()
                if jdbc_type in _INTEGER_TYPES
            ),
            None,
        )
        return self.spark.read.jdbc(
            self._url,
            f"(SELECT {select_list} FROM {identifier(name)}) scanned",
            predicates=(
                self._ranges(name, identifier(partition_column))
                if partition_column
                else None
            ),
            properties={**self._properties, **options, "fetchsize": "10000"},
        )

    def ensure_table(self, table: Table, columns: Sequence[str] | None = None) -> None:
        """Create a table and its constraints if it does not exist, optionally with only `columns`.

        Nested columns are stored as JSON strings. Foreign keys are added only for parent tables
        that exist.
        """
        if table.name not in self:
            fields = [
                field
                for field in table.stored_fields
                if not columns or field.name in columns
            ]
            existing_tables = set(self)
            with self.transaction() as connection:
                _run(connection, self.dialect.create_table(table.name, table, fields))
                self._declare_rules(connection, table, fields, existing_tables)

    def replace_tables(
        self, tables: Mapping[Table, DataFrame], verify: Verifier
    ) -> None:
        """Recreate tables with new data and all constraints. Parent tables must come first.

        Data is loaded into staging tables, which `verify(name, source_df, staged_df)` may reject.
        They are then swapped in together, atomically if the database supports transactional DDL.
        """
        fields_by_table = {
            table: _resolve_fields(table, df) for table, df in tables.items()
        }

        def load_staging_table(table: Table) -> None:
            staging_name = table.name + _STAGING_SUFFIX
            source_df = self._storable(tables[table])
            self._write(staging_name, source_df, "append")
            verify(table.name, source_df, self[staging_name])

        for table in tables:
            self.drop(table.name + _STAGING_SUFFIX)
            self.execute(
                self.dialect.create_table(
                    table.name + _STAGING_SUFFIX, table, fields_by_table[table]
                )
            )
        with concurrent_jobs(self.spark, width=_MAX_CONCURRENT_TABLES) as submit:
            for table in tables:
                submit(load_staging_table, table)
        existing_tables = set(self)
        target_tables = {table.name for table in tables}
        with self.transaction() as connection:
            for table in reversed(tables):
                if table.name in existing_tables:
                    _run(connection, f"DROP TABLE {identifier(table.name)}")
            for table in tables:
                _run(
                    connection,
                    self.dialect.rename_table(table.name + _STAGING_SUFFIX, table.name),
                )
                self._declare_rules(
                    connection,
                    table,
                    fields_by_table[table],
                    existing_tables | target_tables,
                )

    def foreign_keys(self, name: str) -> int:
        """Return the number of foreign keys the catalog lists for a table."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getImportedKeys(
                None, connection.getSchema(), name
            )
            return len(set(self._fetch(result_set, ["FK_NAME"])))

    def insert_new(
        self,
        name: str,
        rows: DataFrame,
        key_columns: Sequence[str],
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> int:
        """Insert rows whose key is not yet in the table and return the number inserted.

        `rows` must be unique on `key_columns`. A task lost just after committing would hit
        duplicate keys on retry, so each attempt repeats the anti-join against the current table.
        """
        inserted_count = None
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            missing_df = rows.join(
                self[name].select(*key_columns), list(key_columns), "left_anti"
            )
            rows = materialize(
                self._storable(missing_df).repartition(self._connections, *key_columns)
            )
            inserted_count = rows.count() if inserted_count is None else inserted_count
            try:
                if inserted_count:
                    sorted_df = rows.sortWithinPartitions(*key_columns)
                    self._write(name, sorted_df, "append", batchsize=str(batch_size))
                break
            except Py4JJavaError:
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "Writing to %s failed; trying again with the rows still missing",
                    name,
                )
        return inserted_count

    def create_from(self, name: str, rows: DataFrame) -> None:
        """Create a table from `rows` without constraints, storing nested columns as JSON strings."""
        self._write(name, self._storable(rows), "errorifexists")

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        if name in self:
            self.execute(f"DROP TABLE {identifier(name)}")

    def execute(self, statement: str) -> None:
        """Execute a single statement that returns no rows."""
        with self._connect() as connection:
            _run(connection, statement)

    def rehearse(
        self, statements: Sequence[str], table_names: Sequence[str]
    ) -> dict[str, int]:
        """Dry-run statements in a rolled-back transaction and return the resulting row counts."""
        with self.transaction() as connection:
            for statement in statements:
                _run(connection, statement)
            row_counts = {}
            for name in table_names:
                query = f"SELECT COUNT(*) FROM {identifier(name)}"
                result_set = connection.createStatement().executeQuery(query)
                [(row_counts[name],)] = self._fetch(result_set, [1])
            connection.rollback()
        return row_counts

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a connection that commits on success and rolls back on error."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()

    def _declare_rules(
        self,
        connection: JavaObject,
        table: Table,
        fields: Sequence[Field],
        existing_tables: set[str],
    ) -> None:
        if self.dialect.is_derby:
            _try_execute(connection, REPLACE_FUNCTION_DDL, tolerated=_ALREADY_EXISTS)
        for statement in self.dialect.add_rules(table, fields):
            _run(connection, statement)
        foreign_keys = [
            fk for fk in table.foreign_keys if fk.parent.name in existing_tables
        ]
        for fk in self._declare_foreign_keys(connection, table, foreign_keys):
            message = "The database cannot %s on delete for %s.%s; it blocks such deletes instead"
            log.warning(message, fk.on_delete.value, table.name, fk.column)

    def _declare_foreign_keys(
        self, connection: JavaObject, table: Table, foreign_keys: Sequence[ForeignKey]
    ) -> Sequence[ForeignKey]:
        """Add all foreign keys and return the smallest subset that had to fall back to NO ACTION.

        Derby requires the same ON DELETE rule on every cascade path to a table.
        """
        for fallback_count in range(len(foreign_keys) + 1):
            for fallback_keys in combinations(foreign_keys, fallback_count):
                savepoint = connection.setSavepoint()
                delete_rules = [
                    OnDelete.BLOCK if fk in fallback_keys else fk.on_delete
                    for fk in foreign_keys
                ]
                statements = map(
                    partial(self.dialect.add_foreign_key, table),
                    foreign_keys,
                    delete_rules,
                )
                if all(
                    _try_execute(connection, statement, _INEXPRESSIBLE_KEY)
                    for statement in statements
                ):
                    return fallback_keys
                connection.rollback(savepoint)
        raise ConfigurationError(
            f"The database refuses the foreign keys of {table.name}"
        )

    def _storable(self, rows: DataFrame) -> DataFrame:
        """Serialize nested columns to JSON, and null out NaN and infinity where unsupported."""
        dtypes = [] if self.dialect.holds_non_finite else rows.dtypes
        finite_columns = {
            name: expr(finite_or_null(quoted(name)))
            for name, dtype in dtypes
            if dtype == "double"
        }
        return serialize_nested_columns(rows).withColumns(finite_columns)

    def _write(self, name: str, rows: DataFrame, mode: str, **options: str) -> None:
        properties = {
            **self._properties,
            "numPartitions": str(self._connections),
            **options,
        }
        rows.write.jdbc(self._url, identifier(name), mode, properties)

    def _table_names(self, pattern: str = "%") -> list[str]:
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), pattern, None
            )
            rows = self._fetch(result_set, ["TABLE_NAME", "TABLE_TYPE"])
        return sorted(name for name, table_type in rows if table_type == "TABLE")

    def _column_types(self, name: str) -> dict[str, str]:
        """Map each column name to its JDBC type, in catalog order."""
        if name not in self:
            raise MissingTableError(f"The database holds no table {name}")
        with self._connect() as connection:
            metadata = connection.prepareStatement(
                f"SELECT * FROM {identifier(name)}"
            ).getMetaData()
            return {
                metadata.getColumnName(index): self._type_names.get(
                    metadata.getColumnType(index)
                )
                for index in range(1, metadata.getColumnCount() + 1)
            }

    def _ranges(self, name: str, column: str) -> list[str] | None:
        """Build predicates for similarly sized JDBC partitions that cover each row exactly once.

        IDs are clustered, so equal strides would leave most tasks idle. Instead, bisect the range
        with the most rows until there is one partition per connection.
        """
        range_heap: list[tuple[int, int, int]] = []
        with self._connect() as connection:

            def push_range_stats(predicate: str) -> None:
                result_set = connection.createStatement().executeQuery(
                    f"SELECT COUNT(*), MIN({column}), MAX({column})"
                    f" FROM {identifier(name)} WHERE {predicate}"
                )
                [(row_count, low, high)] = self._fetch(result_set, [1, 2, 3])
                if row_count and low < high:
                    heapq.heappush(range_heap, (-row_count, low, high))

            push_range_stats(f"{column} IS NOT NULL")
            boundaries = []
            while range_heap and len(boundaries) + 1 < self._connections:
                _, low, high = heapq.heappop(range_heap)
                boundaries.append((low + high) // 2)
                push_range_stats(f"{column} BETWEEN {low} AND {boundaries[-1]}")
                push_range_stats(f"{column} BETWEEN {boundaries[-1] + 1} AND {high}")
        if not boundaries:
            return None
        boundaries.sort()
        inner_predicates = (
            f"{column} > {low} AND {column} <= {high}"
            for low, high in pairwise(boundaries)
        )
        return [
            f"{column} IS NULL OR {column} <= {boundaries[0]}",
            *inner_predicates,
            f"{column} > {boundaries[-1]}",
        ]

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        """Connect through Spark's JDBC connection factory so that `--jars` applies."""
        with closing(self._connection_factory.apply(-1)) as connection:
            yield connection

    @cached_property
    def _connection_factory(self) -> JavaObject:
        jvm = self.spark._jvm
        properties = {**self._properties, "url": self._url, "dbtable": "none"}
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(properties)
        )
        return self.dialect.jvm.createConnectionFactory(options)

    @cached_property
    def _type_names(self) -> dict[int, str]:
        jdbc_types = self.spark._jvm.java.sql.JDBCType.values()
        return {
            jdbc_type.getVendorTypeNumber(): jdbc_type.getName()
            for jdbc_type in jdbc_types
        }

    @staticmethod
    def _fetch(result_set: JavaObject, columns: Sequence[str | int]) -> list[tuple]:
        rows = []
        while result_set.next():
            rows.append(tuple(result_set.getObject(column) for column in columns))
        return rows


def _resolve_fields(table: Table, rows: DataFrame) -> list[Field]:
    """Return a Field for each column of `rows`, using the table's definition where available."""
    declared_fields = {field.name: field for field in table.stored_fields}
    return [
        declared_fields.get(name, Field(name, dtype)) for name, dtype in rows.dtypes
    ]


def _run(connection: JavaObject, statement: str) -> None:
    with closing(connection.createStatement()) as jdbc_statement:
        jdbc_statement.executeUpdate(statement)


def _try_execute(connection: JavaObject, statement: str, tolerated: str) -> bool:
    try:
        _run(connection, statement)
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() != tolerated:
            raise
        return False
    return True
