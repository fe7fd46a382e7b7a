"""DDL generation for relational database tables and their constraints."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

from fieldhouse.model.spec import Field, ForeignKey, OnDelete, Table

_DELETE_RULES = {
    OnDelete.CASCADE: "CASCADE",
    OnDelete.SET_NULL: "SET NULL",
    OnDelete.BLOCK: "NO ACTION",
}
# Derby measures length in UTF-16 code units, so length checks first map each code point to one unit.
REPLACE_FUNCTION_DDL = """CREATE FUNCTION replace_all(
    text VARCHAR(32672), pattern VARCHAR(100), replacement VARCHAR(100)) RETURNS VARCHAR(32672)
    LANGUAGE JAVA PARAMETER STYLE JAVA DETERMINISTIC NO SQL RETURNS NULL ON NULL INPUT
    EXTERNAL NAME 'org.apache.commons.lang3.RegExUtils.replaceAll'"""


def identifier(name: str) -> str:
    """Quote a table or column name as an ANSI SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


class Dialect:
    """DDL builder for a JDBC URL's SQL dialect, using Spark's JDBC type mappings."""

    def __init__(self, spark: SparkSession, url: str) -> None:
        self.jvm = _get_jvm_class(spark, "jdbc.JdbcDialects").get(url)
        self._data_types = _get_jvm_class(spark, "types.DataType")
        self._utilities = _get_jvm_class(spark, "execution.datasources.jdbc.JdbcUtils")
        self.is_derby = url.startswith("jdbc:derby:")
        self.holds_non_finite = url.startswith("jdbc:postgresql:")

    def type_name(self, spark_type: str) -> str:
        """Map a Spark type to a database type. String and nested types map to unbounded text."""
        data_type = self._data_types.fromDDL(
            "string" if "<" in spark_type else spark_type
        )
        return self._utilities.getJdbcType(data_type, self.jvm).databaseTypeDefinition()

    def create_table(self, name: str, table: Table, fields: Sequence[Field]) -> str:
        """Build a `CREATE TABLE` statement with types, defaults and `NOT NULL`, but no keys."""
        column_definitions = ", ".join(self._column(table, field) for field in fields)
        return f"CREATE TABLE {identifier(name)} ({column_definitions})"

    def rename_table(self, old_name: str, new_name: str) -> str:
        """Build a statement that renames a table."""
        template = (
            "RENAME TABLE {} TO {}" if self.is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        return template.format(identifier(old_name), identifier(new_name))

    def add_rules(self, table: Table, fields: Sequence[Field]) -> list[str]:
        """Build DDL for unique constraints on `fields` and length checks their types don't enforce."""
        field_names = {field.name for field in fields}
        unique_keys = filter(
            field_names.issuperset, dict.fromkeys([(table.row_id,), *table.unique_keys])
        )
        constraints = [
            f"UNIQUE ({', '.join(map(identifier, key))})" for key in unique_keys
        ]
        for field in fields:
            if self.is_derby and field.max_length:
                varchar_expr = (
                    f"CAST({identifier(field.name)} AS VARCHAR({2 * field.max_length}))"
                )
                length_expr = f"LENGTH(replace_all({varchar_expr}, '(?s).', '.'))"
                constraints.append(f"CHECK ({length_expr} <= {field.max_length})")
        return [
            f"ALTER TABLE {identifier(table.name)} ADD {constraint}"
            for constraint in constraints
        ]

    def add_foreign_key(
        self, table: Table, foreign_key: ForeignKey, on_delete: OnDelete
    ) -> str:
        """Build a statement that adds a foreign key with the given `ON DELETE` rule."""
        return (
            f"ALTER TABLE {identifier(table.name)} ADD FOREIGN KEY ({identifier(foreign_key.column)})"
            f" REFERENCES {identifier(foreign_key.parent.name)} ({identifier(foreign_key.parent.row_id)})"
            f" ON DELETE {_DELETE_RULES[on_delete]}"
        )

    def _column(self, table: Table, field: Field) -> str:
        set_null_columns = {
            fk.column for fk in table.foreign_keys if fk.on_delete is OnDelete.SET_NULL
        }
        required = (
            field.required or field.name == table.row_id
        ) and field.name not in set_null_columns
        if not field.max_length:
            sql_type = self.type_name(field.type)
        elif self.is_derby:
            # Spark binds null strings as CLOBs on Derby, which VARCHAR columns reject.
            sql_type = f"{'VARCHAR' if required else 'CLOB'}({2 * field.max_length})"
        else:
            sql_type = f"VARCHAR({field.max_length})"
        default = (
            "CURRENT_TIMESTAMP" if field.name in table.audit_columns else field.default
        )
        clauses = [sql_type, default and f"DEFAULT {default}", required and "NOT NULL"]
        return " ".join([identifier(field.name), *filter(None, clauses)])


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.spark.sql.{name}")
