"""Small helpers for building and profiling DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldhouse.functions.sql import array_of, literal, literals, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of constants, such as table names, without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_table_rows(
    tables: Mapping[str, DataFrame], name: str = "row_count"
) -> DataFrame:
    """Return the `table_name` and row count of one or more tables, including empty ones."""
    return union_all(
        df.selectExpr(f"{literal(table_name)} AS table_name", f"count(*) AS {name}")
        for table_name, df in tables.items()
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's type, row count, null count and exact sum (decimals) in one pass."""
    dtypes = dict(df.dtypes)
    non_null_counts = array_of(f"count({quoted(name)})" for name in columns)
    totals = array_of(
        f"sum({quoted(name)})" if dtypes[name].startswith("decimal") else "NULL"
        for name in columns
    )
    return (
        df.selectExpr(
            "count(*) AS row_count",
            f"{non_null_counts} AS filled",
            f"{totals} AS totals",
        )
        .selectExpr(
            "*", f"posexplode(array({literals(columns)})) AS (index, column_name)"
        )
        .selectExpr(
            "column_name",
            f"array({literals(dtypes[name] for name in columns)})[index] AS data_type",
            "row_count",
            "row_count - filled[index] AS null_count",
            "CAST(totals[index] AS decimal(38,3)) AS total",
        )
    )
