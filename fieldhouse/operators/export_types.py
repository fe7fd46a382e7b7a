"""Convert tables to and from portable types that all Parquet readers interpret consistently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from fieldhouse.errors import SchemaMismatchError
from fieldhouse.functions import json, numbers
from fieldhouse.functions.sql import alias_exprs, array_of, quoted, row_of
from fieldhouse.model.spec import Table

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_FRACTIONAL_TYPES = (DoubleType, DecimalType)
_PORTABLE_TYPES = (
    IntegralType,
    FloatType,
    BooleanType,
    StringType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def to_export_types(df: DataFrame) -> DataFrame:
    """Cast doubles and decimals to decimal(18,3) and nested values to JSON.

    Other non-portable types become strings. NaN and infinities become null. A finite number that
    overflows fails the job.
    """
    return df.selectExpr(
        *alias_exprs({field.name: _export_cast_sql(field) for field in df.schema})
    )


def from_export_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast exported rows back to the table's stored types; numbers that overflow become null."""
    if missing_columns := [
        name for name in table.stored_columns if name not in df.columns
    ]:
        raise SchemaMismatchError(
            f"The export of {table.name} lacks {', '.join(missing_columns)}"
        )
    columns = {}
    for field in StructType.fromDDL(table.ddl):
        column = quoted(field.name)
        data_type = field.dataType.simpleString()
        is_nested = isinstance(field.dataType, _NESTED_TYPES)
        columns[field.name] = (
            json.parse_trusted(column, data_type)
            if is_nested
            else f"try_cast({column} AS {data_type})"
        )
    return df.selectExpr(*alias_exprs(columns))


def count_round_trip_losses(
    loaded_df: DataFrame, imported_df: DataFrame, row_id: str
) -> DataFrame:
    """Return one row of `imported_rows`, `identical_rows`, `rounded_values` and `nulled_values`.

    An export may only round fractional values or set them to null. Any other difference, or a row
    present on only one side, fails the job.
    """
    fractional_columns = [
        field.name
        for field in loaded_df.schema
        if isinstance(field.dataType, _FRACTIONAL_TYPES)
    ]
    exact_values = row_of(
        name for name in loaded_df.columns if name not in fractional_columns
    )
    fractional_values = f"CAST({array_of(f'double({quoted(name)})' for name in fractional_columns)} AS array<double>)"
    before_df = loaded_df.selectExpr(
        row_id, f"{exact_values} AS others", f"{fractional_values} AS before"
    )
    after_df = imported_df.selectExpr(
        row_id, f"{exact_values} AS others_after", f"{fractional_values} AS after"
    )

    def count_matches_sql(condition: str) -> str:
        """Sum one term per column, since higher-order array functions do not support codegen."""
        pairs = (
            {"was": f"before[{i}]", "now": f"after[{i}]"}
            for i in range(len(fractional_columns))
        )
        return _balanced_sum_sql(
            [f"IF({condition.format(**pair)}, 1, 0)" for pair in pairs]
        )

    mismatch_error = (
        f"raise_error(concat('The row with {row_id} ', {row_id}, ' did not come back'))"
    )
    return (
        before_df.join(after_df, row_id, "full")
        .selectExpr(
            f"IF(others <=> others_after, {count_matches_sql('NOT {was} <=> {now}')}, {mismatch_error}) AS changed",
            f"{count_matches_sql('{was} <> {now}')} AS rounded",
            f"{count_matches_sql('{was} IS NOT NULL AND {now} IS NULL')} AS nulled",
        )
        .selectExpr(
            "count(*) AS imported_rows",
            "count_if(changed = 0) AS identical_rows",
            "coalesce(sum(rounded), 0) AS rounded_values",
            "coalesce(sum(nulled), 0) AS nulled_values",
        )
    )


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON strings, leaving other columns unchanged."""
    columns = {
        field.name: (
            _export_cast_sql(field)
            if isinstance(field.dataType, _NESTED_TYPES)
            else quoted(field.name)
        )
        for field in df.schema
    }
    return df.selectExpr(*alias_exprs(columns))


def _balanced_sum_sql(terms: list[str]) -> str:
    """Sum the terms as a balanced tree to keep the expression shallow for wide tables."""
    if midpoint := len(terms) // 2:
        return f"({_balanced_sum_sql(terms[:midpoint])} + {_balanced_sum_sql(terms[midpoint:])})"
    return terms[0] if terms else "0"


def _export_cast_sql(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, _FRACTIONAL_TYPES):
        return numbers.to_decimal_or_fail(column)
    if isinstance(field.dataType, _NESTED_TYPES):
        return json.encode(column)
    return (
        column if isinstance(field.dataType, _PORTABLE_TYPES) else f"string({column})"
    )
